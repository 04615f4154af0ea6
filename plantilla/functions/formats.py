"""Parse CSV lines and JSON arrays stored in a string column."""

import json
import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from plantilla.functions.text import empty_as_null

# A quoted value without its closing quote. The possessive quantifiers keep matching linear on very long fields.
_UNCLOSED_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex


def split_csv_line(line: Column, separator: str = ",") -> Column:
    """Split an RFC 4180 line into fields, preserving their quotes.

    Unlike ``from_csv``, this needs no schema up front, so files with different headers can share a scan.
    """
    sep_pattern = re.escape(separator)
    field_pattern = rf'{sep_pattern}({_UNCLOSED_QUOTE_PATTERN}"(?={sep_pattern}|\z)|[^{sep_pattern}]*+)'
    quoted_fields = regexp_extract_all(
        concat(lit(separator), line), lit(field_pattern), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, sep_pattern))


def csv_line_ends_in_quotes(line: Column, separator: str = ",") -> Column:
    """Check whether a record's first line ends inside a quoted value. Quotes open only at the start of a field."""
    sep_pattern = re.escape(separator)
    closed_field_pattern = (
        rf'(?:{_UNCLOSED_QUOTE_PATTERN}"|(?!"))[^{sep_pattern}]*+{sep_pattern}'
    )
    return line.contains('"') & line.rlike(
        rf"\A(?:{closed_field_pattern})*+{_UNCLOSED_QUOTE_PATTERN}\z"
    )


def csv_value(field: Column) -> Column:
    """Unquote a field from :func:`split_csv_line`, preserving whitespace and converting empty strings to null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return empty_as_null(
        when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    )


def try_parse_json_array(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into the intermediate result expected by :func:`extract_json_objects`.

    On its own, ``from_json`` accepts a single object as an array and ignores any content after the first value.
    Parsing the text as the first of two nested arrays rejects both cases. The second array holds a random sentinel,
    so the input cannot close the outer array itself. The first field of ``schema`` must be a string.
    """
    suffix = lit(f",{json.dumps([{schema.names[0]: _END_SENTINEL}])}]")
    return from_json(
        concat(lit("["), text, suffix),
        ArrayType(ArrayType(schema)),
        _STRICT_JSON_OPTIONS,
    )


def extract_json_objects(parsed: Column) -> Column:
    """Return the objects from :func:`try_parse_json_array`, or null unless the text was a single array of objects."""
    objects = get(parsed, 0)
    is_complete = (size(parsed) == 2) & to_json(get(parsed, 1)).contains(_END_SENTINEL)
    return when(is_complete & forall(objects, lambda item: item.isNotNull()), objects)
