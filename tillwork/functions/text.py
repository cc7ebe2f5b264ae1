"""Case- and accent-insensitive text comparison."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin, Greek and Cyrillic letters lie below this code point.
_CODE_POINT_LIMIT = 0x2000
_FIRST_ACCENT, _LAST_ACCENT = "\u0300", "\u036f"


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each precomposed lowercase accented letter to its base letter."""
    unaccent_map = {"ς": "σ"}
    for letter in map(chr, range(_CODE_POINT_LIMIT)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            letter.islower()
            and marks
            and all(_FIRST_ACCENT <= mark <= _LAST_ACCENT for mark in marks)
        ):
            unaccent_map[letter] = base
    return unaccent_map


def fold(text: Column) -> Column:
    """Build a case- and accent-insensitive comparison key. Whitespace is significant.

    Unlike a collated column, the key is a plain string, so it can be hash-aggregated and stored.
    """
    lowercased = F.lower(text)
    unaccent_map = _build_unaccent_map()
    unaccented = F.translate(
        lowercased, "".join(unaccent_map), "".join(unaccent_map.values())
    )
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, lowercased).otherwise(
        F.regexp_replace(unaccented, f"[{_FIRST_ACCENT}-{_LAST_ACCENT}]", "")
    )
