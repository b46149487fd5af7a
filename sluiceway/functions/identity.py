"""Name, address and phone normalization for record matching. Unusable values become null."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    create_map,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    transform,
    translate,
    trim,
    xxhash64,
)

# Standard abbreviations for address terms.
_ABBREVIATIONS = {
    "avenue": "ave",
    "block": "blk",
    "boulevard": "blvd",
    "crescent": "cres",
    "drive": "dr",
    "lane": "ln",
    "place": "pl",
    "road": "rd",
    "street": "st",
    "terrace": "ter",
}
# Manually entered placeholders for missing values, as normalized by `_words`.
_PLACEHOLDERS = ("n a", "na", "nil", "none", "null", "tbc", "unknown")

_NAME_NOISE_PATTERN = r'"[^"]*+"|\([^()]*+\)|[\'’]'
_PHONE_EXTENSION_PATTERN = r"(?:ext|x|#)\D*+\d*+\s*+\z"
_LOCAL_PHONE_PATTERN = r"(?!(\d)\1*+\z)\d{7,8}\z"


def _build_ascii_folding_map() -> dict[str, str]:
    """Map accented Latin and full-width characters to their base ASCII characters."""
    characters = map(
        chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F))
    )
    base_chars = {
        c: unicodedata.normalize("NFKD", c)[0] for c in characters if not c.isupper()
    }
    return {character: base for character, base in base_chars.items() if base.isascii()}


_ASCII_FOLDING_MAP = _build_ascii_folding_map()


def comparable_name(name: Column) -> Column:
    """Normalize a name to ignore case, accents, punctuation, word order and quoted nicknames."""
    return array_join(array_sort(split(_words(name), " ")), " ")


def comparable_address(address: Column) -> Column:
    """Normalize an address to ignore case, punctuation, abbreviations and parenthesized notes."""
    abbreviation_map = create_map(
        *(lit(word) for pair in _ABBREVIATIONS.items() for word in pair)
    )
    words = split(regexp_replace(_words(address), r"\b0+(?=\d)", ""), " ")
    return array_join(
        transform(words, lambda word: coalesce(abbreviation_map[word], word)), " "
    )


def comparable_phone(phone: Column) -> Column:
    """Extract the local digits of a phone number, dropping the country code and extension.

    Incomplete numbers and placeholders made of one repeated digit return null.
    """
    digits = regexp_replace(
        _fold_case_and_accents(phone), rf"{_PHONE_EXTENSION_PATTERN}|\D", ""
    )
    return nullif(regexp_extract(digits, _LOCAL_PHONE_PATTERN, 0), lit(""))


def hash_deletion_variants(text: Column) -> Column:
    """Hash a string of any length and each of its single-character deletion variants.

    Two strings share a hash if they differ by one substitution, deletion, insertion or adjacent
    transposition. This turns fuzzy matching into an equality comparison.
    """
    return transform(
        sequence(lit(1), length(text) + 1),
        lambda position: xxhash64(overlay(text, lit(""), position, 1)),
    )


def _fold_case_and_accents(text: Column) -> Column:
    return translate(
        lower(text), "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )


def _words(text: Column) -> Column:
    """Normalize text to lowercase, unaccented words separated by single spaces."""
    cleaned = regexp_replace(
        _fold_case_and_accents(text),
        rf"{_NAME_NOISE_PATTERN}|\p{{InCombiningDiacriticalMarks}}",
        "",
    )
    words = trim(regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " "))
    return nullif(
        regexp_replace(words, rf"\A(?:{'|'.join(_PLACEHOLDERS)})\z", ""), lit("")
    )
