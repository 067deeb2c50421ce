"""Text normalisation: trimming, missing-value markers, accent folding and header names."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII transliterations for characters that do not decompose into a base letter and an accent.
ASCII_TRANSLITERATIONS = {
    "’": "'",
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ł": "l",
}

_CAMEL_BOUNDARY = "(?<=[a-z])(?=[A-Z])"
_SEPARATORS = "[^a-z0-9]+"


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def text_or_null(text: Column) -> Column:
    """Trim a CSV field and convert the two missing-value markers, empty and ``NA``, to null."""
    # Fast path: most fields are a single ASCII token, and this check is 3x faster than trimming.
    is_ascii_token = text.rlike(r"\A(?!NA\z)[!-~]++\z")
    is_missing = text.rlike(r"(?U)\A\s*+(?:NA\s*+)?\z")
    return F.when(is_ascii_token, text).when(~is_missing, trim(text))


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first ``pattern`` match, or null if there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def ascii_fold(text: Column) -> Column:
    """Lowercase text and transliterate it to ASCII, dropping characters with no equivalent.

    The result is the same on every platform, and for precomposed and combining accents.
    """
    lowered = F.lower(text)
    accented, unaccented = _build_accent_table()
    folded = F.translate(lowered, accented, unaccented)
    for character, replacement in ASCII_TRANSLITERATIONS.items():
        folded = F.replace(folded, F.lit(character), F.lit(replacement))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(
        F.regexp_replace(folded, r"[^\x00-\x7F]", "")
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the precomposed characters unchanged by lowercasing, and their base characters."""
    base_by_character = {}
    for character in map(chr, range(0x80, 0x3000)):
        base = unicodedata.normalize("NFD", character)[0]
        is_foldable = base.isascii() or base in ASCII_TRANSLITERATIONS
        if is_foldable and base != character and character == character.lower():
            base_by_character[character] = base
    return "".join(base_by_character), "".join(base_by_character.values())


def snake_case_name(name: str) -> str:
    """Convert a header to snake case, e.g. ``TotalNoOfLines`` to ``total_no_of_lines``."""
    return re.sub(_SEPARATORS, "_", re.sub(_CAMEL_BOUNDARY, "_", name).lower()).strip(
        "_"
    )


def snake_case(name: Column) -> Column:
    """Convert headers stored as column values to snake case, like :func:`snake_case_name`."""
    lowered = F.lower(F.regexp_replace(name, _CAMEL_BOUNDARY, "_"))
    return F.btrim(F.regexp_replace(lowered, _SEPARATORS, "_"), F.lit("_"))
