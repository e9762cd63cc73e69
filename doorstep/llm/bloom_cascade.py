"""Exact set membership as a column expression, using a Bloom filter cascade.

Follows Larisch et al., "CRLite" (2017). The first filter holds the member keys, the second holds the first filter's
false positives, the third holds the members that are false positives of the second, and so on until none remain.
For any key in the universe the cascade was built over, the first filter to reject it determines its membership.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from doorstep.sources.literals import literal_long_array
from doorstep.sources.scratch import materialize_as_parquet


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with a false positive rate of about one in ``2 ** probes``."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int, probes: int, seed: int) -> BloomFilter:
        """Build a filter for ``num_keys`` keys with a distributed bitwise OR, collecting only the final bit array."""
        num_words = math.ceil(num_keys * probes / math.log(2) / 64)
        key_probes = keys.select("key", explode(_probe_indices(probes)).alias("probe"))
        word, bit = _bit_position(col("key"), col("probe"), seed, num_words)
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
        words = dict(key_probes.groupBy(word).agg(bit_or(mask)).collect())
        return cls(
            seed, probes, tuple(words.get(index, 0) for index in range(num_words))
        )

    def might_contain(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            word, bit = _bit_position(key, probe, self.seed, len(self.words))
            return bit_get(literal_long_array(self.words)[word], bit) == 1

        return forall(_probe_indices(self.probes), is_bit_set)


def _probe_indices(probes: int) -> Column:
    return literal_long_array(range(probes))


def _bit_position(
    key: Column, probe: Column, seed: int, num_words: int
) -> tuple[Column, Column]:
    digest = xxhash64(lit(seed), probe, key)
    return pmod(shiftright(digest, 6), num_words).cast("int"), digest.bitwiseAND(
        63
    ).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """Ordered Bloom filters whose total size is linear in the member count and logarithmic in the universe size."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        probes: int = 6,
    ) -> BloomCascade:
        """Build a cascade that separates the materialized, distinct ``members`` from the rest of ``universe``.

        Both need a ``key`` column. The universe may contain duplicates. It is scanned once, and only keys that pass
        the first filter are shuffled. ``universe_size`` is an estimate used to size that filter so that it yields
        fewer false positives than there are members.
        """
        levels, included, excluded = [], members, universe
        while num_keys := included.count():
            min_probes = 0 if levels else (universe_size // num_keys).bit_length()
            levels.append(
                BloomFilter.of(
                    included, num_keys, max(probes, min_probes), seed=len(levels)
                )
            )
            hits = excluded.filter(levels[-1].might_contain(col("key"))).select(
                "key", lit(False).alias("inside")
            )
            merged = (
                hits.union(included.select("key", lit(True)))
                .groupBy("key")
                .agg(F.max("inside").alias("inside"))
            )
            included, excluded = (
                materialize_as_parquet(
                    merged.filter("NOT inside").select("key"), "false-positives"
                ),
                included,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Keys outside the universe may produce false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
