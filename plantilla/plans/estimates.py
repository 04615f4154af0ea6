"""Approximate aggregations using mergeable sketches: rows are scanned once and only sketches are shuffled."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    grouping,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    substr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from plantilla.operators.clean import drop_blank_keys
from plantilla.operators.joins import union_all
from plantilla.plans.cleansed import bookings, staff
from plantilla.schemas import KEY
from plantilla.sources.tables import Tables

# A theta sketch with 2**14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
_LOG_ENTRIES = 14
_RANK_ACCURACY = 1_000
_TRACKED_KEYS = 10_000
_TASKS_PER_MERGE = 1_000


def estimate_headcounts(bookings_df: DataFrame) -> DataFrame:
    """Count bookings and estimate distinct employees per project, per role and overall, labelled by ``dimension``."""

    def build_partial_sketches(column: str) -> DataFrame:
        groups = bookings_df.groupBy(col(column).alias("label"), _sketch_merge_group())
        return groups.agg(
            count("*").alias("n"),
            theta_sketch_agg(xxhash64(KEY), _LOG_ENTRIES).alias("people"),
        )

    headcount = theta_sketch_estimate(theta_union_agg("people", _LOG_ENTRIES))
    measures = F.sum("n").alias("n_bookings"), headcount.alias("approx_people")
    projects = (
        build_partial_sketches("proyecto")
        .groupBy("label")
        .agg(lit("proyecto").alias("dimension"), *measures)
    )
    # Roll up the few role sketches into the overall sketch to avoid a third scan.
    dimension = (
        when(grouping("label") == 0, "rol").otherwise("total").alias("dimension")
    )
    roles = build_partial_sketches("rol").rollup("label").agg(dimension, *measures)
    return projects.unionByName(roles).select(
        "dimension", "label", "n_bookings", "approx_people"
    )


def estimate_salary_percentiles(
    employees: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate salary percentiles per title. Each is a salary observed for that title, within 0.1% rank error."""
    salaries = percentile_approx(
        "sueldo", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    columns = [
        salaries[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return employees.groupBy("puesto").agg(count("*").alias("n_employees"), *columns)


def estimate_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each pair of sources, estimate the distinct emails in each source, their union and their intersection."""
    emails = union_all(
        drop_blank_keys(source, KEY).select(col(KEY).alias(name))
        for name, source in sources.items()
    )
    groups = emails.groupBy(_sketch_merge_group())
    partial_sketches = groups.agg(
        *[theta_sketch_agg(name, _LOG_ENTRIES).alias(name) for name in sources]
    )
    sketches = partial_sketches.agg(
        *[theta_union_agg(name, _LOG_ENTRIES).alias(name) for name in sources]
    )

    def estimate_overlap(a: str, b: str) -> Column:
        size_a = theta_sketch_estimate(a)
        size_b = theta_sketch_estimate(b)
        return struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            size_a.alias("approx_a"),
            size_b.alias("approx_b"),
            theta_sketch_estimate(theta_union(a, b, _LOG_ENTRIES)).alias(
                "approx_union"
            ),
            least(
                theta_sketch_estimate(theta_intersection(a, b)), size_a, size_b
            ).alias("approx_shared"),
        )

    return sketches.select(
        inline(
            array(
                *[estimate_overlap(a, b) for a, b in combinations(sorted(sources), 2)]
            )
        )
    )


def estimate_frequent_keys(
    sources: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find every email with at least ``min_share`` of a source's rows, excluding any below half that share.

    Null and blank emails count as values. The sketch error is under 0.04% of the row count, and the threshold is
    midway between the two shares.
    """
    threshold = 0.75 * min_share
    # The sketch does not accept nulls or empty strings, so prefix every email and encode null as a sentinel.
    encoded_key = coalesce(concat(lit("="), KEY), lit("null")).alias("tagged")
    keys = union_all(
        source.select(lit(name).alias("source_table"), encoded_key)
        for name, source in sources.items()
    )
    partial_sketches = keys.groupBy("source_table", _sketch_merge_group()).agg(
        expr(f"approx_top_k_accumulate(tagged, {_TRACKED_KEYS})").alias("sketch"),
        count("*").alias("n"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_KEYS}), {int(2 / min_share)})"
    )
    by_source = partial_sketches.groupBy("source_table").agg(
        top_k.alias("top"), F.sum("n").alias("source_rows")
    )
    frequent = by_source.select("*", inline("top")).where(
        col("count") >= col("source_rows") * threshold
    )
    email = when(col("item").startswith("="), substr("item", lit(2)))
    return frequent.select(
        "source_table",
        email.alias(KEY),
        col("count").alias("approx_rows"),
        "source_rows",
    )


def _sketch_merge_group() -> Column:
    """Group partitions for a two-stage merge, so no single task has to merge a sketch from every partition."""
    return floor(spark_partition_id() / _TASKS_PER_MERGE)


def approx_project_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees per project, per role and overall."""
    return estimate_headcounts(bookings(Tables(spark, data_dir).assignments))


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per title, for pay benchmarks."""
    return estimate_salary_percentiles(staff(Tables(spark, data_dir).employees))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many emails the sources share, to catch a broken delivery before a run."""
    return estimate_overlaps(Tables(spark, data_dir).sources)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys in each source, such as shared accounts and placeholder emails."""
    return estimate_frequent_keys(Tables(spark, data_dir).sources)
