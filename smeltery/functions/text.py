"""Expressions for codes, keys and free text. A "space" is U+0020 only, so tabs are preserved."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    create_map,
    lit,
    nullif,
    replace,
    rtrim,
    substr,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from smeltery.functions.logic import ColumnOrName, column

UNKNOWN = "n/a"


def normalize_key(text: ColumnOrName) -> Column:
    """Normalize a string key for comparison by uppercasing it and trimming trailing spaces."""
    return upper(rtrim(text))


def _lookup_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up a code's label, ignoring case and surrounding spaces; null if unmapped."""
    entries = [
        lit(text) for key, label in labels.items() for text in (key.upper(), label)
    ]
    return try_element_at(create_map(*entries), upper(trim(code)))


def decode(
    code: ColumnOrName, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, using ``default`` for null or unmapped codes."""
    return coalesce(_lookup_label(code, labels), lit(default))


def standardize(
    text: ColumnOrName, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map known spellings to labels and blanks or nulls to ``default``; trim all other values."""
    return coalesce(
        _lookup_label(text, {**labels, "": default}), trim(text), lit(default)
    )


def split_key(key: ColumnOrName, width: int = 5) -> tuple[Column, Column]:
    """Split a key such as ``AB-CD-EF-12`` into group id ``AB_CD`` and remainder ``EF-12``.

    The group id comes from the first ``width`` characters; the separator after it is dropped.
    """
    group_id = replace(F.substring(key, 1, width), lit("-"), lit("_"))
    return group_id, substr(key, lit(width + 2))


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` once from the start of the text, ignoring case."""
    has_prefix = upper(F.substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(column(text))


def remove_separator(text: ColumnOrName, separator: str) -> Column:
    """Remove every occurrence of the literal ``separator``."""
    return replace(text, lit(separator))


def coalesce_known(sources: Sequence[ColumnOrName], unknown: str = UNKNOWN) -> Column:
    """Return the first value that is neither null nor ``unknown``, defaulting to ``unknown``."""
    sentinel = lit(unknown)
    return coalesce(*(nullif(source, sentinel) for source in sources), sentinel)


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case."""
    return contains(upper(text), upper(lit(substring)))


def text_pattern(text: ColumnOrName) -> Column:
    """Mask ASCII digits as ``9`` and letters as ``A`` or ``a``, preserving other characters."""
    mask_chars = (
        "9" * len(digits) + "A" * len(ascii_uppercase) + "a" * len(ascii_lowercase)
    )
    return translate(text, digits + ascii_uppercase + ascii_lowercase, mask_chars)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only spaces. Null input returns null."""
    return trim(text) == ""


def is_padded(text: ColumnOrName) -> Column:
    """Check whether the text has leading or trailing spaces. Null input returns null."""
    return trim(text) != column(text)


def padded_side(text: ColumnOrName) -> Column:
    """Return which side is padded with spaces: ``leading``, ``trailing``, ``both`` or null."""
    leading = column(text).startswith(" ")
    trailing = column(text).endswith(" ")
    return (
        when(leading & trailing, "both")
        .when(leading, "leading")
        .when(trailing, "trailing")
    )
