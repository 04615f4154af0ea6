"""Parquet, CSV and JSON readers and writers, configured for lossless round trips.

Writers overwrite only previous output of the same format and reject a directory that contains anything else. New
output is fully staged before the old is replaced (see :mod:`~plantilla.sources.commits`), so failed writes lose no data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from plantilla.operators.joins import union_all
from plantilla.sources.commits import committed_folders, finish_commit, replace_output
from plantilla.sources.large_json import split_json_array
from plantilla.sources.splitting import get_large_file_threshold

# RFC 4180. Spark's defaults would escape quotes with a backslash and trim whitespace, which changes keys.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads each multiline CSV file in a single task, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 250_000
_OBJECTS_PER_ARRAY = 20_000


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame backed by the written files."""
    replace_output(rows.sparkSession, path, "part-*.parquet", rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned_parquet(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite the table at ``path``, partitioned on the ``by`` columns. Empty partition values are stored as null.

    Rebalancing writes one file for a small partition and spreads a large one across as many tasks as needed. ``rows``
    may be derived from the table being overwritten.
    """
    replace_output(
        rows.sparkSession,
        path,
        f"{by[0]}=*",
        rows.hint("rebalance", *by).write.partitionBy(*by).parquet,
    )


def scan_partitioned_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a partitioned Parquet table with its columns in ``schema`` order.

    The explicit schema keeps partition values such as ``007`` as strings and makes an empty directory readable.
    The result is complete even if the last write was interrupted mid-commit.
    """
    return union_all(
        map(spark.read.schema(schema).parquet, committed_folders(spark, path))
    ).select(*schema.names)


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV with a header in every file. Nulls and empty strings are both written as empty fields."""
    options = {
        **CSV_DIALECT,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
    }
    _save(
        rows.sparkSession,
        rows.write.format("csv").options(**options),
        path,
        mode,
        "part-*.csv*",
    )


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False
) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that does not match ``schema``.

    Set ``line_breaks`` for files from :func:`write_csv` that may contain multiline values. Reads are then
    parallelized per file instead of per block.
    """
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    return (
        reader.options(multiLine=True, lineSep="\n") if line_breaks else reader
    ).csv(path)


def write_json(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 JSON Lines with accents unescaped. Unlike a JSON array, it can be written and read in parallel."""
    _save(
        rows.sparkSession,
        rows.write.format("json").option("encoding", "UTF-8"),
        path,
        mode,
        "part-*.json*",
    )


def write_json_arrays(
    rows: DataFrame, path: str, objects_per_file: int = _OBJECTS_PER_ARRAY
) -> None:
    """Overwrite ``path`` with one pretty-printed JSON array per UTF-8 file, for tools that only import arrays.

    Each array is read in full, so its size is capped at ``objects_per_file``. Empty input produces one empty array.
    """
    json_col = replace(to_json(struct("*"), {"pretty": "true"}), lit("\n"), lit("\n  "))
    df = rows.select(
        monotonically_increasing_id().alias("id"),
        concat(lit("\n  "), json_col).alias("text"),
    )
    df = df.unionByName(
        rows.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
    )
    file_groups = (
        df.withColumn("file", expr(f"id div {objects_per_file}"))
        .repartitionByRange("file")
        .groupBy("file")
    )
    array_body = array_join(sort_array(collect_list(struct("id", "text")))["text"], ",")
    arrays_df = file_groups.agg(
        concat(lit("["), array_body, lit("\n]")).alias("text")
    ).select("text")
    replace_output(
        rows.sparkSession,
        path,
        "part-*.txt",
        arrays_df.write.option("maxRecordsPerFile", 1).text,
    )


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def scan_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain one JSON array. A malformed file fails the read instead of producing null rows.

    Files larger than one task's share of the input bytes are split across tasks using a structural index.
    """
    unsplit_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    if (threshold := get_large_file_threshold(spark, path)) is None:
        return unsplit_df
    large_files_df = split_json_array(
        spark, path, schema, above_bytes=threshold
    ).select("object.*")
    return unsplit_df.where(col("_metadata.file_size") <= threshold).union(
        large_files_df
    )


def _save(
    spark: SparkSession, writer: DataFrameWriter, path: str, mode: str, output_glob: str
) -> None:
    if mode == "overwrite":
        replace_output(spark, path, output_glob, writer.save)
    else:
        finish_commit(spark, path)
        writer.mode(mode).save(path)
