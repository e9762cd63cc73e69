"""Block codec for token files: a range coder driven by an adaptive context-mixing model.

The next-token distribution mixes three predictions: the id that usually follows the last two ids (order 2), the id
that usually follows the last id (order 1), and the id frequencies so far (order 0). Mixing weights are learned from
each prediction's hit rate at the same confidence. Frequencies and weights are updated at least every 64 steps
throughout the block. The model is reset for each block, so blocks are encoded and decoded independently, and all
arithmetic uses integers, so decoding is deterministic across machines.

A block is split into lanes that share the model and advance in lockstep, one id per step, so each step takes only a
few vectorised operations. Binary layout (little-endian):

    "CMR2", u32 id count, u32 alphabet size, u32 CRC-32 of the ids as u32 | u16 digit count per lane
    | u32 digits, lane by lane | u32 CRC-32 of all preceding bytes

Legacy "CMR1" blocks have the same layout and remain readable; their frequencies and weights are frozen after step 192.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from doorstep.llm.ragged import ragged_ranges

MAX_ALPHABET = 1 << 19

_MAGIC = b"CMR2"
_HEADER = struct.Struct("<4sIII")
_LANE_IDS = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 17
# Update schedule for frequencies and weights, by format version: frequent during warm-up, then at regular intervals.
_MODEL_UPDATE_STEPS = {
    _MAGIC: (1, 4, 16, *range(64, _LANE_IDS, 64)),
    b"CMR1": (1, 4, 16, 64, 192),
}
# A lane's range stays between 2**31 and 2**63. If it drops lower, the lane emits a 32-bit digit and renormalises.
_FLOOR_BITS = 31
_FULL_RANGE = 1 << 63


class CorruptBlockError(ValueError):
    """Raised when the bytes are not a valid block or fail checksum verification."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a possibly empty array of token ids, all of which must be below ``MAX_ALPHABET``."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"Token ids must be below {MAX_ALPHABET}.")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded_ids = np.zeros(n_lanes * n_steps, np.int32)
    padded_ids[: len(ids)] = ids
    model = _Mixture(alphabet_size, n_lanes, n_steps, _MODEL_UPDATE_STEPS[_MAGIC])
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    digits = np.zeros((n_steps + 1) * n_lanes, np.uint64)
    cursor = np.arange(n_lanes)
    for step_ids in np.ascontiguousarray(padded_ids.reshape(n_lanes, n_steps).T):
        start, size = model.advance(step_ids)
        unit = width >> _FREQUENCY_BITS + _WEIGHT_BITS
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < 1 << _FLOOR_BITS)
        renorm_low = low.take(renorm_lanes)
        write_pos = cursor.take(renorm_lanes)
        digits[write_pos], cursor[renorm_lanes] = (
            renorm_low >> _FLOOR_BITS,
            write_pos + n_lanes,
        )
        low[renorm_lanes], width[renorm_lanes] = (
            renorm_low & (1 << _FLOOR_BITS) - 1
        ) << 32, width.take(renorm_lanes) << 32
    digits[cursor] = (low + ((1 << _FLOOR_BITS) - 1)) >> _FLOOR_BITS

    digit_counts = cursor // n_lanes + 1
    digit_indices = ragged_ranges(np.zeros(n_lanes, np.int64), digit_counts)
    digits = digits.take(digit_indices.values * n_lanes + digit_indices.owners())
    while (carry_indices := np.flatnonzero(digits >= 1 << 32)).size:
        digits[carry_indices] -= 1 << 32
        digits[carry_indices - 1] += 1
    header = _HEADER.pack(
        _MAGIC, len(ids), alphabet_size, zlib.crc32(ids.astype("<u4"))
    )
    body = (
        header + digit_counts.astype("<u2").tobytes() + digits.astype("<u4").tobytes()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, returned as little-endian unsigned 32-bit integers."""
    if (
        not block.startswith(tuple(_MODEL_UPDATE_STEPS))
        or struct.pack("<I", zlib.crc32(block[:-4])) != block[-4:]
    ):
        raise CorruptBlockError("A block of token ids is damaged.")
    magic, n_ids, alphabet_size, checksum = _HEADER.unpack_from(block)
    n_lanes, n_steps = _lane_shape(n_ids)
    digit_counts = np.frombuffer(block, "<u2", n_lanes, _HEADER.size).astype(np.int64)
    lane_ends = np.cumsum(digit_counts)
    # Each lane reads one digit past its end, and that digit must be zero.
    digits = np.insert(
        np.frombuffer(block, "<u4", lane_ends[-1], _HEADER.size + 2 * n_lanes),
        lane_ends,
        0,
    )
    cursor = lane_ends - digit_counts + np.arange(n_lanes) + 1
    # Offset from the range's lower bound, with one more bit of precision than the range.
    code = digits[cursor - 1].astype(np.uint64) << 32 | digits[cursor]
    model = _Mixture(alphabet_size, n_lanes, n_steps, _MODEL_UPDATE_STEPS[magic])
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    for _ in range(n_steps):
        unit = width >> _FREQUENCY_BITS + _WEIGHT_BITS
        code_unit = unit << 1
        start, size = model.advance(model.ids_at((code // code_unit).astype(np.int32)))
        code -= code_unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < 1 << _FLOOR_BITS)
        read_pos = cursor.take(renorm_lanes) + 1
        code[renorm_lanes], width[renorm_lanes], cursor[renorm_lanes] = (
            code.take(renorm_lanes) << 32 | digits.take(read_pos),
            width.take(renorm_lanes) << 32,
            read_pos,
        )
    ids = model.history.T.astype("<u4", order="C").ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("A block decodes to other token ids than were written.")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and ids per lane. Unused trailing slots are zero-padded."""
    n_lanes = max(1, -(-n_ids // _LANE_IDS))
    return n_lanes, -(-n_ids // n_lanes)


class _Predictor:
    """Predicts the next id for each context, with a saturating confidence counter (0-3) decremented on a miss."""

    def __init__(self, n_contexts: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._table.take(self._contexts)
        self.guess, self.confidence = entries >> 2, entries & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        prediction = self.guess + (ids - self.guess) * (self.confidence == 0)
        # If several lanes share a context, the last write wins in both the encoder and the decoder.
        self._table[self._contexts] = prediction << 2 | (
            self.confidence + hit + hit - 1
        ).clip(0, 3)


class _Mixture:
    """Mixture distribution over each lane's next id, represented as integer intervals ordered by id."""

    def __init__(
        self,
        alphabet_size: int,
        n_lanes: int,
        n_steps: int,
        update_steps: tuple[int, ...],
    ) -> None:
        self._renewals = update_steps
        self.history = np.zeros((n_steps, n_lanes), np.int32)
        self._outcomes = np.zeros((n_steps, n_lanes), np.uint8)
        self._order1 = _Predictor(alphabet_size)
        self._order2 = _Predictor(1 << _CONTEXT_BITS)
        self._id_counts = np.zeros(alphabet_size, np.int64)
        # Hit counts (neither, order 1, order 2, both), indexed by both confidences and whether the predictions agree.
        self._outcome_counts = np.tile([8, 1, 1, 0], (32, 1))
        self._step = self._counted = 0
        self._last = np.zeros(n_lanes, np.int32)
        self._renew()
        self._predict(self._last)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's current interval, then update the model and advance one step."""
        order1, order2 = self._order1, self._order2
        hit1 = (ids == order1.guess).astype(np.int32)
        hit2 = (ids == order2.guess).astype(np.int32)
        index = ids.astype(np.intp)
        start = self._weight0 * self._starts.take(index)
        start += self._mass1 * (ids > order1.guess) + self._mass2 * (ids > order2.guess)
        size = (
            self._weight0 * self._sizes.take(index)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        order1.learn(ids, hit1)
        order2.learn(ids, hit2)
        self.history[self._step] = ids
        self._outcomes[self._step] = self._state << 2 | hit2 << 1 | hit1
        self._step += 1
        if self._step in self._renewals:
            self._renew()
        self._predict(ids)
        return start.astype(np.uint64), size.astype(np.uint64)

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracting the probability mass of the two predictions maps each point onto the order-0 distribution.
        """
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._weight0 * self._starts.take(pred1) + self._mass2 * (
            pred1 > pred2
        )
        start2 = self._weight0 * self._starts.take(pred2) + self._mass1 * (
            pred1 <= pred2
        )
        mass_below1 = np.minimum(np.maximum(points, start1) - start1, self._mass1)
        mass_below2 = np.minimum(np.maximum(points, start2) - start2, self._mass2)
        if self._owners is None:
            alphabet_size = len(self._sizes)
            self._owners = np.repeat(
                np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
                self._sizes,
            )
        return self._owners.take(
            (points - mass_below1 - mass_below2) // self._weight0
        ).astype(np.int32)

    def _predict(self, ids: np.ndarray) -> None:
        context_hash = (
            self._last.view(np.uint32) * 0x85EBCA6B + ids.view(np.uint32)
        ) * 0x9E3779B1
        order1, order2, self._last = self._order1, self._order2, ids
        order1.look_up(ids)
        order2.look_up(context_hash >> 32 - _CONTEXT_BITS)
        self._state = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.guess == order2.guess)
        )
        state = self._state.astype(np.intp)
        self._mass1, self._mass2 = self._masses1.take(state), self._masses2.take(state)
        self._weight0 = (1 << _WEIGHT_BITS) - (
            self._mass1 + self._mass2 >> _FREQUENCY_BITS
        )

    def _renew(self) -> None:
        new_steps, self._counted = slice(self._counted, self._step), self._step
        alphabet_size = len(self._id_counts)
        self._id_counts += np.bincount(
            self.history[new_steps].ravel(), minlength=alphabet_size
        )
        self._outcome_counts += np.bincount(
            self._outcomes[new_steps].ravel(), minlength=128
        ).reshape(32, 4)

        smoothed = 64 * self._id_counts + 1
        self._sizes = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - alphabet_size) // smoothed.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._owners = None
        _, only1, only2, both = self._outcome_counts.T
        weights = 1 + np.array([only1, only2 + both]) * (
            (1 << _WEIGHT_BITS) - 3
        ) // self._outcome_counts.sum(axis=1)
        self._masses1, self._masses2 = (weights << _FREQUENCY_BITS).astype(np.int32)
