"""Parse numbers and dates from untrusted text. Invalid input returns null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from plantilla.functions import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A\s*[+-]?\d+(\.\d*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\.\d+\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)(\d{4}-\d\d?-\d\d?)(?:[T ]\d\d:\d\d.*)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse a plain decimal and truncate it to an integer: ``' 30000.9 '`` becomes 30000 and ``'-.5'`` becomes 0.

    Returns null for exponents, separators, non-numeric text and values that overflow 32 bits.
    """
    text = as_column(text)
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; ``2024-3-7`` and ``2025-02-30`` return null."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Like :func:`parse_iso_date`, but also accept ``' 2024-3-7'``, ``'2024-03-07T09:30:00Z'`` and ``'07/03/2024'``.

    Slash-separated dates are parsed day first. Any time of day and time zone are ignored.
    """
    year_first = regexp_replace(trim(as_column(text)), _DAY_FIRST_PATTERN, "$3-$2-$1")
    return regexp_extract(year_first, _YEAR_FIRST_PATTERN, 1).try_cast("date")
