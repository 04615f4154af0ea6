"""Parallel conversion of the source systems' full exports, each a single large file, to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, get, lit, raise_error, size, when

from plantilla.operators.joins import union_all
from plantilla.schemas import (
    CSV_HEADERS,
    EMPLOYEE_COLUMNS,
    KEY,
    REVIEW_COLUMNS,
    text_schema,
)
from plantilla.sources.files import write_parquet
from plantilla.sources.large_csv import HeaderError, split_csv
from plantilla.sources.large_json import split_json_array
from plantilla.sources.splitting import number_records
from plantilla.sources.tables import EMPLOYEES, REVIEWS
from plantilla.workspace import Scratch

RECORD_NUMBER = "record_no"
STAGED_COLUMNS = (
    "source_table",
    RECORD_NUMBER,
    *dict.fromkeys((KEY, *EMPLOYEE_COLUMNS, *REVIEW_COLUMNS)),
)


def stage_exports(
    spark: SparkSession,
    employees_csv: str,
    reviews_json: str,
    output: str,
    readers: int | None = None,
) -> DataFrame:
    """Overwrite ``output`` with all records from an employee CSV file and a review JSON array; return the staged rows.

    ``record_no`` numbers each file's records from 1, so it can serve as their load order. Strings are unchanged, except
    that an empty CSV field becomes null. Each file is read by at least ``readers`` tasks, one per core by default, and
    the result does not depend on the parallelism. A truncated array or a malformed record fails the run and leaves the
    existing output intact.
    """
    readers = readers or spark.sparkContext.defaultParallelism
    with Scratch(spark, "exports") as scratch:
        sources = {
            EMPLOYEES: _read_employees_csv(spark, employees_csv, readers, scratch),
            REVIEWS: _read_reviews_json(spark, reviews_json, readers, scratch),
        }
        records = union_all(
            df.withColumn("source_table", lit(name)) for name, df in sources.items()
        )
        return write_parquet(records.select(*STAGED_COLUMNS), output)


def _read_employees_csv(
    spark: SparkSession, path: str, readers: int, scratch: Scratch
) -> DataFrame:
    """Read the employee CSV, matching headers by canonical name or alias in any order and ignoring extra columns."""
    header, records = split_csv(spark, path, readers=readers, scratch=scratch)
    canonical_names = {alias: name for name, alias in CSV_HEADERS.items()}
    names = [canonical_names.get(name, name) for name in header]
    if missing := [name for name in EMPLOYEE_COLUMNS if name not in names]:
        raise HeaderError(f"The header of {path} lacks {', '.join(missing)}")
    error_message = format_string(
        "Record %d of %s has a wrong number of fields", RECORD_NUMBER, "file"
    )
    values = when(size("values") == len(header), col("values")).otherwise(
        raise_error(error_message)
    )
    validated = number_records(records, RECORD_NUMBER).withColumn("values", values)
    return validated.select(
        RECORD_NUMBER,
        *(get("values", names.index(name)).alias(name) for name in EMPLOYEE_COLUMNS),
    )


def _read_reviews_json(
    spark: SparkSession, path: str, readers: int, scratch: Scratch
) -> DataFrame:
    objects = split_json_array(
        spark, path, text_schema(REVIEW_COLUMNS), readers=readers, scratch=scratch
    )
    return number_records(objects, RECORD_NUMBER).select(RECORD_NUMBER, "object.*")
