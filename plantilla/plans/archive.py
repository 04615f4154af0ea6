"""The change feed archive, partitioned by arrival month, with periodic compaction of its small daily files."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dayofmonth,
    lit,
    pmod,
    to_date,
    trunc,
)
from pyspark.sql.types import DateType, StructField, StructType

from plantilla.operators.skew import lookup_join
from plantilla.sources import catalog, storage
from plantilla.sources.partitioned import PartitionedTable
from plantilla.sources.tables import CHANGES, Tables
from plantilla.workspace import make_scratch_path

MONTH = "month_start"
ROWS_PER_FILE = 100_000

_MAX_DAYS_PER_MONTH = 31
_ROWS_PER_TASK = 2_000_000


def open_archive(
    changes: DataFrame, path: str, database: str, rows_per_file: int = ROWS_PER_FILE
) -> PartitionedTable:
    """Open the archive at ``path``. On first use, populate it from ``changes`` with separate files for each day."""
    spark = changes.sparkSession
    schema = StructType([*changes.schema, StructField(MONTH, DateType())])
    if not storage.is_complete(spark, path):
        storage.require_safe_overwrite(spark, path, f"{MONTH}=*")
        # Each task handles a single day of the month, so no output file mixes days.
        tasks_per_day = max(
            1, math.ceil(changes.count() / _MAX_DAYS_PER_MONTH / _ROWS_PER_TASK)
        )
        partition_id = (dayofmonth("recibido") - 1) * tasks_per_day + pmod(
            F.hash("cambio_id"), lit(tasks_per_day)
        )
        daily = changes.repartitionById(
            _MAX_DAYS_PER_MONTH * tasks_per_day, partition_id
        )
        daily = daily.withColumn(MONTH, trunc(to_date("recibido"), "month"))
        daily.write.partitionBy(MONTH).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(path)
        storage.mark_complete(spark, path)
    archive = PartitionedTable(
        spark, database, CHANGES, path, schema, MONTH, rows_per_file=rows_per_file
    )
    archive.register()
    return archive


def summarize_files_by_month(archive: PartitionedTable) -> DataFrame:
    """Return each month's ``n_files``, ``n_rows`` and row count of its ``largest`` file, without reading data columns."""
    files_by_month = (
        archive.scan().groupBy(MONTH, "_metadata.file_path").count().groupBy(MONTH)
    )
    return files_by_month.agg(
        count("*").alias("n_files"),
        F.sum("count").alias("n_rows"),
        F.max("count").alias("largest"),
    )


def compact(archive: PartitionedTable) -> list[date]:
    """Rewrite partitions that have an oversized file or over twice the files they need, and return their months.

    Any interrupted run is completed first. Compaction is idempotent: a rerun rewrites nothing.
    """
    archive.recover()
    target_files = ceil(col("n_rows") / archive.rows_per_file)
    to_compact = summarize_files_by_month(archive).where(
        (col("n_files") > 2 * target_files) | (col("largest") > archive.rows_per_file)
    )
    if months := sorted(month for (month,) in to_compact.select(MONTH).collect()):
        archive.replace_partitions(months, archive.scan().where(archive.within(months)))
    return months


def compact_change_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the daily files of the change feed archive and return its rows with their month's file count."""
    output = output or make_scratch_path(spark, "archive")
    database = database or catalog.create_unique_database(spark)
    archive = open_archive(
        Tables(spark, data_dir).changes, output, database, rows_per_file
    )
    compact(archive)
    with_file_stats = lookup_join(
        archive.scan(), summarize_files_by_month(archive), [MONTH], ["cambio_id"]
    )
    return with_file_stats.select(*archive.schema.names, "n_files")
