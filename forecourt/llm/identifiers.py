"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

The patterns use lookbehinds to avoid starting mid-run and possessive quantifiers to avoid backtracking. This does not
change the matches, but prevents quadratic time and stack overflows on a megabyte-long run of digits or letters.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from forecourt.llm.expressions import bind
from forecourt.llm.spans import find_matches

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


class Detector(NamedTuple):
    """A regex `pattern` and an `is_valid` check for its matches. Texts without the substring `clue` are skipped."""

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
        return length(digits).between(14, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return bind(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", is_valid=_is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number),
)


def build_name_detector(kind: str, names: Collection[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for a list of names, such as people or diseases."""
    alternation = (
        "|".join(
            re.escape(name) for name in sorted(names, key=len, reverse=True) if name
        )
        or "(?!)"
    )
    return Detector(
        kind, rf"(?iu)(?<![{TERM_CHARACTERS}])(?:{alternation})(?![{TERM_CHARACTERS}])"
    )


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the spans (start, priority, end, kind, value) in a non-null text, sorted by start, then detector order.

    Detectors run independently, so spans of different kinds may overlap. An invalid match is dropped entirely.
    """

    def find_spans(priority: int, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: labelled_span(match, priority, detector.kind, match["value"]),
        )
        return when(text.contains(detector.clue), spans).otherwise(array())

    return sort_array(concat(*(find_spans(*entry) for entry in enumerate(detectors))))


def labelled_span(match: Column, priority: int, kind: str, value: Column) -> Column:
    fields = {
        "start": match["start"],
        "priority": lit(priority),
        "end": match["end"],
        "kind": lit(kind),
    }
    return struct(
        *(column.alias(name) for name, column in fields.items()), value.alias("value")
    )
