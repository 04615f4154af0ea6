"""Parallel reader for files containing a single JSON array of objects, either pretty-printed or on one line.

Files are split at every closing brace. A brace ends an element if it is outside a string and closes the outermost
object, as determined by the structural index in :mod:`~plantilla.sources.splitting`. Each element is parsed separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    instr,
    length,
    lit,
    raise_error,
    regexp_replace,
    replace,
    some,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StructType

from plantilla.sources.splitting import PLACE, Syntax, split_records
from plantilla.workspace import Scratch

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


class MalformedJsonArrayError(ValueError):
    """Raised when a file is not a properly terminated JSON array, typically because it was truncated."""


def split_json_array(
    spark: SparkSession,
    path: str,
    schema: StructType,
    above_bytes: int = 0,
    readers: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read UTF-8 JSON array files, returning each element's position and its ``object`` parsed with ``schema``.

    Truncated files, files with content after the array, and empty paths are rejected eagerly, before any object can be
    read. Malformed content inside an array fails the job that reads the objects. The last three arguments are passed
    to :func:`~plantilla.sources.splitting.split_records`.
    """
    records = with_array_elements(
        split_records(spark, path, JSON_ARRAY, above_bytes, readers, scratch)
    )
    file_status_df = (
        records.where("is_first OR is_tail")
        .groupBy("file")
        .agg(some("closes").alias("is_closed"))
    )
    is_closed, file = file_status_df.agg(F.min(struct("is_closed", "file"))).first()[
        0
    ] or (False, path)
    if not is_closed:
        raise MalformedJsonArrayError(
            f"{file} is not one complete JSON array of objects"
        )

    malformed_error = raise_error(
        concat("file", lit(" is not a JSON array of objects with commas between them"))
    )
    parsed = from_json(
        coalesce("element", malformed_error), schema, {"mode": "FAILFAST"}
    )
    return records.where("NOT is_tail").select(*PLACE, parsed.alias("object"))


def with_array_elements(records: DataFrame) -> DataFrame:
    """Add ``element`` (the JSON text, if the record validly starts one) and ``closes`` (whether it ends the array)."""
    text = col("text")

    def matches_prefix(first_pattern: str, rest_pattern: str) -> Column:
        return when(
            col("is_first"), text.rlike(rf"\A{_WHITESPACE_PATTERN}{first_pattern}")
        ).otherwise(text.rlike(rf"\A{_WHITESPACE_PATTERN}{rest_pattern}"))

    starts_element = matches_prefix(
        rf"\[{_WHITESPACE_PATTERN}\{{", rf",{_WHITESPACE_PATTERN}\{{"
    )
    element = when(starts_element, concat(substr(text, instr(text, "{")), lit("}")))
    closes_array = col("is_tail") & matches_prefix(
        rf"\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z",
        rf"\]{_WHITESPACE_PATTERN}\z",
    )
    return records.withColumns({"element": element, "closes": closes_array})


def _extract_structural_chars(token: Column) -> Column:
    """Strip a token down to its unescaped opening braces and quotes."""
    return regexp_replace(token, r'(?s)\\.|[^"{\\]++', "")


def _count_occurrences(text: Column, character: str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def _ends_in_string(outline: Column) -> Column:
    return _count_occurrences(outline, '"') % 2 == 1


def _depth_delta(outline: Column) -> Column:
    n_open_braces = _count_occurrences(regexp_replace(outline, '"[^"]*+"?', ""), "{")
    return n_open_braces - (~_ends_in_string(outline)).cast("int")


JSON_ARRAY = Syntax("}", _ends_in_string, _depth_delta, _extract_structural_chars)
