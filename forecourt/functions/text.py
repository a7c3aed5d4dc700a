"""Clean and normalise scraped and manually entered text."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# No code point from the Mathematical Operators block onwards decomposes into an ASCII letter or digit.
_END_OF_LATIN = 0x2200


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave line breaks and non-breaking spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def clean_brand(text: Column) -> Column:
    """Extract the brand from the text after a page's label by removing colons and surrounding whitespace."""
    return strip_whitespace(translate(text, ":", ""))


def address_key(address: Column) -> Column:
    """Normalise an address by lowercasing it and collapsing whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(address), f"{_WHITESPACE_PATTERN}+", " "))


def brand_key(brand: Column) -> Column:
    """Normalise a brand to unaccented lowercase letters and digits, so that spelling variants share a key."""
    folding_map = _build_ascii_folding_map()
    return regexp_replace(
        translate(brand, "".join(folding_map), "".join(folding_map.values())),
        "[^a-z0-9]",
        "",
    )


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each character to the ASCII letter it yields after NFD normalisation and lowercasing, if any."""
    letters = {
        character: re.sub("[^a-z]", "", unicodedata.normalize("NFD", character).lower())
        for character in map(chr, range(_END_OF_LATIN))
    }
    return {character: letter for character, letter in letters.items() if letter}
