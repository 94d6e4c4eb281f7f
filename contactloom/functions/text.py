"""Text expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    split,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from contactloom.functions.conditions import first_match

# Code point ranges with the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)

# Spanish and Portuguese accented letters and their unaccented equivalents.
ACCENTED_CHARS = "áàâãéêíóôõúüçñ"
UNACCENTED_CHARS = "aaaaeeiooouucn"


def label_by_pattern(
    text: Column, patterns: Sequence[tuple[str, str]], default: str
) -> Column:
    """Return the label of the first matching LIKE pattern, or ``default``."""
    return first_match(
        ((text.like(pattern), label) for pattern, label in patterns), default
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this handles tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_null_or_empty(text: Column | str) -> Column:
    """Return true for null or the empty string."""
    return coalesce(text, lit("")) == ""


def piece(text: Column | str, separator: str, index: int) -> Column:
    """Split on a literal separator and return the element at a zero-based index, or null if out of range."""
    pattern = "".join(char if char.isalnum() else f"\\{char}" for char in separator)
    return get(split(text, pattern), index)


def parse_tags(text: Column | str) -> Column:
    """Parse comma-separated text into an array of trimmed, non-empty tags, preserving order and duplicates."""
    raw_tags = split(coalesce(text, lit("")), ",")
    return array_remove(transform(raw_tags, strip), "")


def format_tags(tags: Column | str) -> Column:
    """Format a tag array as editable comma-separated text that ``parse_tags`` can parse."""
    return concat_ws(", ", tags)


def abbreviate(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters for display, appending an ellipsis if truncated."""
    ellipsis = when(length(text) > max_length, "...").otherwise("")
    return concat(substring(text, 1, max_length), ellipsis)


def json_text(value: Column | str) -> Column:
    """Serialize a nested value to JSON, preserving null fields and microseconds so that it round-trips."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return to_json(value, options)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words, in order. Tokens containing digits are dropped."""
    normalized = translate(
        lower(coalesce(text, lit(""))), ACCENTED_CHARS, UNACCENTED_CHARS
    )
    return regexp_extract_all(normalized, lit(r"(?<![\p{L}\d])\p{L}++(?!\d)"), 0)
