"""Detect support messages in which a customer says that someone else is charged differently.

A match requires three cues: a fee mention, a reference to another person, account or device, and a contrast. They may
appear in one sentence, or the fee or person may come from preceding sentences, as in "I was charged Rs 50. My friend
was not."
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    get,
    regexp_replace,
    split,
    transform,
)

from doorstep.functions.columns import let, named_struct

# The pattern lists cover English, Hindi and romanised Hindi. This one matches mentions of the cash-on-delivery fee.
FEE_PATTERNS = (
    r"fees?|(?:sur)?charge[sd]?|shulk|शुल्क|फ़?ीस|चार्ज",
    r"(?:pays?|paid|paying|costs?|asked for)(?:\s+\S+){0,3}\s+(?:more|less|extra|nothing|rupees)",
    r"free (?:cod|cash)|(?:cod|cash|delivery) (?:is|was) free",
)

# False positives: "charge" in the context of batteries, responsibility or card payments.
FEE_EXCLUSION_PATTERNS = (
    r"(?:not|\w+n.t|never) charge(?! (?:me|us|him|her|them|my|other))|(?:holds?|keeps?|loses?) (?:\w+ )?charge",
    r"in charge|charged twice|(?:charge nahi|चार्ज नहीं) (?:ho|हो)",
)

# References to other customers, accounts or devices.
OTHER_PEOPLE_PATTERNS = (
    r"(?:friend|cousin|brother|sister|neighbou?r|colleague|co-?worker|\w*mate|relative|parent|landlord|boss)s?",
    r"wife|husband|mother|father|mom|mum|dad|son|daughter|uncle|aunt|family|lady|guy|next door",
    r"(?:other|another|different|second|fresh|new) (?:phone|mobile|tablet|device|account|number|login|profile)",
    r"(?:account|customer|user|shopper|buyer)s|people|others|(?:some|every)(?:one|body)|he|she|his|hers?|theirs",
    r"dost|bhai|behen|padosi|logon?|doosr[eo]n?|दोस्त(?:ों)?|भाई|बहन|पड़ोसी|दूसर(?:ों|े)|लोग(?:ों)?|खातों",
)

# Phrases indicating that one party pays the fee and the other does not.
CONTRAST_PATTERNS = (
    r"(?:no|without(?: the| any| a)?)(?: \w+){0,3} (?:fee|(?:sur)?charge)s?",
    r"(?:not|never|\w+n.t)(?: \w+){0,2} (?:asked|charged|sees?|pays?|paid|gets?|ha(?:s|ve|d))",
    r"not (?:on|for|to|every\w+)|(?:some|certain)(?: \w+){1,3} (?:charged|pay|paid|get|see)",
    r"nothing|exempt|free|waived|gone|discount|unlike|while|whereas|only|just for|(?:more|less|higher|lower) than",
    r"why me|nahi (?:laga|liya|diya|lagta)|sirf|नहीं (?:लगा|लिया|दिया|लगता)|सिर्फ़?|केवल",
)

# Phrases that count as both a reference to others and a contrast.
SINGLED_OUT_PATTERNS = (
    r"(?:nobody|no one) else|the only one|(?:only|just) (?:me|mine)|singled out|pick who|सिर्फ़? मुझ(?:े|से)",
)

# Contrasts that depend on earlier context: "My friend was not", "Nothing like that on theirs", "No fee on it".
ELLIPSIS_PATTERNS = (
    r"(?:(?:do|does|did|is|am|are|was|were|has|have) not|\w+n.t)(?=\W*$)",
    r"nothing like (?:that|this|it)|no such",
)
BACK_REFERENCE_PATTERNS = (r"on (?:it|that|that one)(?=\W*$)",)

# A full stop ends a sentence only before whitespace, and not in "Rs. 50".
_SENTENCE_END = r"(?i)(?:(?<!\brs)\.(?=\s)|[!?।\r\n])[\s.!?]*"


def _whole_word_regex(patterns: tuple[str, ...]) -> str:
    """Build a case-insensitive regex matching any pattern on word boundaries, so "fee" does not match "coffee"."""
    return rf"(?iU)\b(?:{'|'.join(patterns)})\b"


def mentions_fee(message: Column) -> Column:
    return regexp_replace(
        message, _whole_word_regex(FEE_EXCLUSION_PATTERNS), " "
    ).rlike(_whole_word_regex(FEE_PATTERNS))


def compares_fees(message: Column) -> Column:
    """Return whether a fee comparison appears anywhere in the message, regardless of its length."""

    def extract_cues(sentence: Column) -> Column:
        patterns_by_cue = {
            "others": OTHER_PEOPLE_PATTERNS + SINGLED_OUT_PATTERNS,
            "contrast": CONTRAST_PATTERNS + SINGLED_OUT_PATTERNS + ELLIPSIS_PATTERNS,
            "elliptic": ELLIPSIS_PATTERNS,
            "refers_back": BACK_REFERENCE_PATTERNS,
        }
        matches = {
            cue: sentence.rlike(_whole_word_regex(patterns))
            for cue, patterns in patterns_by_cue.items()
        }
        return named_struct(fee=mentions_fee(sentence), **matches)

    def contains_comparison(sentence_cues: Column) -> Column:
        def is_comparison(current: Column, index: Column) -> Column:
            prev = get(sentence_cues, index - 1)
            second_prev = get(sentence_cues, index - 2)
            has_fee = current["fee"] | current["elliptic"] & (
                prev["fee"] | second_prev["fee"] & prev["others"]
            )
            return (
                current["contrast"]
                & has_fee
                & (current["others"] | current["refers_back"] & prev["others"])
            )

        return array_contains(
            array_compact(transform(sentence_cues, is_comparison)), True
        )

    return mentions_fee(message) & let(
        transform(split(message, _SENTENCE_END), extract_cues), contains_comparison
    )
