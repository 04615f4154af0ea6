"""String predicates and normalization helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    unhex,
)

from plantilla.functions import ColumnOrName, as_column


def is_not_blank(text: ColumnOrName) -> Column:
    """Return false (never null) for null, empty or all-space text. Tabs and non-breaking spaces count as content."""
    text = as_column(text)
    return text.isNotNull() & (trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    return ~is_not_blank(text)


def empty_as_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def normalize_email(email: ColumnOrName, trim_chars: str = " ") -> Column:
    """Strip ``trim_chars`` from both ends of the address and lowercase its ASCII letters."""
    return translate(btrim(email, lit(trim_chars)), ascii_uppercase, ascii_lowercase)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters and combining marks, in order. Null returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)


def row_digest(*columns: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest of the values in ``columns``. Nulls and empty strings hash differently."""
    fields = [
        as_column(column).alias(str(index)) for index, column in enumerate(columns)
    ]
    return unhex(sha2(to_json(struct(*fields)), 256))
