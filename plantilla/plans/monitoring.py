"""Pipeline monitoring: upload statistics, change feed lag and data quality checks on the published mart."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    nullif,
    struct,
    to_date,
    trunc,
)

from plantilla.functions.parsing import parse_iso_date
from plantilla.functions.text import is_blank, row_digest
from plantilla.functions.times import epoch_seconds
from plantilla.operators.clean import within_ranges
from plantilla.operators.histograms import histogram, quantile
from plantilla.operators.joins import union_all
from plantilla.operators.shape import band_column
from plantilla.operators.skew import lookup_join
from plantilla.plans.publish import published_mart
from plantilla.rules import DEFAULT_RULES, Rules
from plantilla.schemas import KEY, RATINGS
from plantilla.sources.landing import csv_lines, json_records, unreadable_json_files
from plantilla.sources.tables import (
    ASSIGNMENT_FILES,
    EMPLOYEE_FILES,
    REVIEW_FILES,
    Tables,
)
from plantilla.workspace import materialize


def report_uploads(
    csv_uploads: Mapping[str, DataFrame], json_uploads: Mapping[str, DataFrame]
) -> DataFrame:
    """Count records and malformed lines per upload, and link duplicates to the earliest upload of the same content.

    An unreadable JSON file counts as one malformed line.
    """
    dfs = [
        (name, csv_lines(files).select("archivo_id", "well_formed"))
        for name, files in csv_uploads.items()
    ]
    for name, files in json_uploads.items():
        for df, is_readable in (
            (json_records(files, [KEY]), True),
            (unreadable_json_files(files), False),
        ):
            dfs.append(
                (name, df.select("archivo_id", lit(is_readable).alias("well_formed")))
            )
    for name, files in {**csv_uploads, **json_uploads}.items():
        dfs.append(
            (
                name,
                files.select(
                    "archivo_id", "ruta", row_digest("contenido").alias("digest")
                ),
            )
        )

    combined = union_all(df.withColumn("source_table", lit(name)) for name, df in dfs)
    uploads = combined.groupBy("source_table", "archivo_id").agg(
        F.max("ruta").alias("ruta"),
        F.max("digest").alias("digest"),
        count_if("well_formed").alias("n_records"),
        count_if(~col("well_formed")).alias("n_malformed"),
    )
    uploads = materialize(uploads, "uploads")
    join_keys = ["source_table", "digest"]
    first_uploads = uploads.groupBy(*join_keys).agg(F.min("archivo_id").alias("first"))
    return lookup_join(uploads, first_uploads, join_keys, ["archivo_id"]).select(
        *uploads.drop("digest").columns, nullif("first", "archivo_id").alias("copy_of")
    )


def measure_feed_lag(changes: DataFrame) -> DataFrame:
    """Per arrival month, count dated changes and redeliveries, and measure effective-to-arrival lag in whole hours."""
    month = trunc(to_date("recibido"), "month").alias("month_start")
    lag_hours = floor(
        (epoch_seconds("recibido") - epoch_seconds("vigente_desde")) / 3600
    ).alias("hours")
    deduplicated = (
        changes.where(col("vigente_desde").isNotNull())
        .groupBy("cambio_id", month, lag_hours)
        .count()
    )
    volumes = deduplicated.groupBy("month_start").agg(
        count("*").alias("n_changes"), F.sum(col("count") - 1).alias("n_redeliveries")
    )
    lag_stats = (
        histogram(deduplicated, ["month_start"], "hours")
        .groupBy("month_start")
        .agg(
            quantile("hours", 0.5).alias("median_hours"),
            quantile("hours", 0.95).alias("p95_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
    return volumes.join(lag_stats, "month_start")


def audit_mart(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run data quality checks in a single pass over the mart and return the failed row count for each check.

    An ``error`` violates a rule that the mart job enforces, so the table is corrupt or was written with other rules.
    A ``warning`` is a suspicious value that the job allows.
    """
    errors = {
        "blank_email": is_blank(KEY),
        "number_out_of_range": ~within_ranges(
            rules.employee_ranges | rules.assignment_ranges
        ),
        "wrong_salary_band": ~col("categoria_sueldo").eqNullSafe(col("_band")),
    }
    warnings = {
        "missing_name": is_blank("nombre"),
        "missing_department": is_blank("departamento"),
        "missing_title": is_blank("puesto"),
        "missing_project": is_blank("proyecto"),
        "unknown_rating": ~coalesce(
            col("nivel_rendimiento").isin(*RATINGS), lit(False)
        ),
        "unreadable_review_date": parse_iso_date("fecha_ultima_evaluacion").isNull(),
    }
    banded = band_column(
        mart, "sueldo", "_band", rules.salary_bands, rules.top_salary_band
    )
    failure_counts = [
        count_if(condition).alias(name)
        for name, condition in (errors | warnings).items()
    ]
    per_email = banded.groupBy(KEY).agg(count("*").alias("n_rows"), *failure_counts)
    per_email = per_email.withColumn("repeated_email", col("n_rows") - 1)

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    checks = [
        struct(
            lit(name).alias("check_name"),
            lit("warning" if name in warnings else "error").alias("severity"),
            sum_or_zero(name).alias("n_failed"),
            sum_or_zero("n_rows").alias("n_rows"),
        )
        for name in ("repeated_email", *errors, *warnings)
    ]
    return per_email.agg(array(*checks).alias("checks")).select(inline("checks"))


def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its record counts, to detect empty, malformed and duplicate uploads."""
    tables = Tables(spark, data_dir)
    return report_uploads(
        tables.read(EMPLOYEE_FILES, ASSIGNMENT_FILES), tables.read(REVIEW_FILES)
    )


def change_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report change feed lag and redeliveries by month."""
    return measure_feed_lag(Tables(spark, data_dir).changes)


def mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart and validate the stored table against its rules."""
    return audit_mart(published_mart(spark, data_dir).read())
