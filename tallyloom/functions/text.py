"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    initcap,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Homoglyphs introduced by text extraction, paired with their Latin equivalents.
_HOMOGLYPHS_BY_SCRIPT = (
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),  # Greek uppercase
    ("αεικνορτυχ", "aeikvoptux"),  # Greek lowercase
    ("АВЕКМНОРСТХУ", "ABEKMHOPCTXY"),  # Cyrillic uppercase
    ("аеорсх", "aeopcx"),  # Cyrillic lowercase
)
HOMOGLYPHS = "".join(homoglyphs for homoglyphs, _ in _HOMOGLYPHS_BY_SCRIPT)
LATIN_EQUIVALENTS = "".join(latin for _, latin in _HOMOGLYPHS_BY_SCRIPT)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; ``trim`` would leave tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters, so ``c6bank`` becomes ``C6Bank``.

    ``initcap`` only treats spaces as word boundaries, so a temporary hyphen and space are inserted
    after each non-space uncased character and removed afterwards.
    """
    delimited = regexp_replace(text, f"[^ {_CASED}]", "$0- ")
    return replace(initcap(delimited), lit("- "))


def first_word(text: Column) -> Column:
    return regexp_extract(text, f"[^{SPACE_PATTERN}]+", 0)


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def _is_ascii(text: Column) -> Column:
    """Check for ASCII-only text, the common case, to skip the slow per-character homoglyph scan."""
    return octet_length(text) == length(text)


def fold_lookalikes(text: Column) -> Column:
    """Replace Greek and Cyrillic homoglyphs with their Latin equivalents."""
    return when(_is_ascii(text), text).otherwise(
        translate(text, HOMOGLYPHS, LATIN_EQUIVALENTS)
    )


def count_lookalikes(text: Column) -> Column:
    without_homoglyphs = translate(text, HOMOGLYPHS, "")
    return when(_is_ascii(text), 0).otherwise(length(text) - length(without_homoglyphs))


def clean_description(text: Column) -> Column:
    """Clean a description for the ledger by replacing homoglyphs and stripping whitespace."""
    return strip(fold_lookalikes(text))


def normalize_description(text: Column) -> Column:
    """Normalize a description for matching: replace homoglyphs, lowercase and remove whitespace."""
    return regexp_replace(lower(fold_lookalikes(text)), f"{SPACE_PATTERN}+", "")


def merchant(description: Column) -> Column:
    """Derive a merchant name by lowercasing a description and dropping digits and punctuation."""
    return trim(regexp_replace(lower(description), r"\P{L}+", " "))


def extract_words(text: Column, min_length: int = 1) -> Column:
    """Tokenize text into lowercase runs of at least ``min_length`` letters, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)


def char_ngrams(text: Column, width: int) -> Column:
    """Return the distinct character n-grams of ``width`` code points."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1))


def fingerprint(text: Column) -> Column:
    """Return a 16-byte MD5 digest, a compact key for text that would be copied many times."""
    return unhex(md5(text))
