"""Data quality checks: source profiling, rows rejected by the mart job, and rejection reasons."""

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    struct,
    trim,
    when,
)

from plantilla.functions.text import is_blank, is_not_blank
from plantilla.operators.clean import Ranges, drop_blank_keys, within_ranges
from plantilla.operators.joins import union_all
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import staff, cast_integer_columns
from plantilla.rules import DEFAULT_RULES, Rules
from plantilla.schemas import EMPLOYEE_COLUMNS, KEY, LOAD_ORDER
from plantilla.sources.files import write_parquet
from plantilla.sources.tables import ASSIGNMENTS, EMPLOYEES, REVIEWS, TITLES, Tables
from plantilla.workspace import make_scratch_path

Sources = Mapping[str, DataFrame]

COUNT_NAMES = {
    EMPLOYEES: "n_empleados",
    ASSIGNMENTS: "n_proyectos",
    REVIEWS: "n_evaluaciones",
}
_CATALOG_BROADCAST_ROWS = 100_000


def numeric_rejection_reason(ranges: Ranges) -> Column:
    """Return ``bad_number`` if any checked column is null, ``out_of_range`` if any is out of bounds, otherwise null.

    The columns must already be cast to numeric types.
    """
    has_null = reduce(or_, [col(name).isNull() for name in ranges], lit(False))
    return when(has_null, "bad_number").when(~within_ranges(ranges), "out_of_range")


def count_funnel(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows remaining per source after each stage of the mart job, scanning each source once."""
    email_summary = _emails_by_source(sources, rules)
    stage_counts = {
        name: {
            "n_raw": coalesce(F.sum(f"{name}.n_rows"), lit(0)),
            "n_deduplicated": F.count(name),
            "n_keyed": count_if(col(name).isNotNull() & is_not_blank(KEY)),
            "n_in_range": count_if(_is_valid_in_source(name)),
            "n_joined": count_if(_reaches_mart(sources)),
        }
        for name in sources
    }
    source_structs = [
        struct(
            lit(name).alias("source_table"),
            *[count.alias(stage) for stage, count in counts.items()],
        )
        for name, counts in stage_counts.items()
    ]
    return email_summary.agg(array(*source_structs).alias("sources")).select(
        inline("sources")
    )


def find_rejected_rows(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the source rows excluded from the mart, with their original values and the first matching ``reason``.

    Reasons are checked in order: ``blank_email``, ``duplicate``, ``bad_number``, ``out_of_range``, ``unmatched``.
    """
    rows = union_all(
        source.select(lit(name).alias("source_table"), "*")
        for name, source in sources.items()
    )
    statuses = _emails_by_source(sources, rules).where(is_not_blank(KEY))
    statuses = statuses.select(KEY, *sources, _reaches_mart(sources).alias("in_mart"))
    first_row = coalesce(
        *[when(col("source_table") == name, col(name)) for name in sources]
    )
    reason = (
        when(is_blank(KEY), "blank_email")
        .when(col(LOAD_ORDER) != first_row[LOAD_ORDER], "duplicate")
        .otherwise(coalesce(first_row["fault"], when(~col("in_mart"), "unmatched")))
    )
    validated = lookup_join(rows, statuses, [KEY], [LOAD_ORDER], "left").select(
        *rows.columns, reason.alias("reason")
    )
    return validated.where(col("reason").isNotNull())


def count_emails(sources: Sources) -> DataFrame:
    """Return one row per non-blank email with its row count in each source."""
    tagged = union_all(
        source.select(KEY, lit(name).alias("source_table"))
        for name, source in sources.items()
    )
    counts = [
        count_if(col("source_table") == name).alias(COUNT_NAMES[name])
        for name in sources
    ]
    return drop_blank_keys(tagged, KEY).groupBy(KEY).agg(*counts)


def find_conflicts(employees: DataFrame) -> DataFrame:
    """Find emails with conflicting duplicates, reporting the retained row's load order and the differing columns.

    Values are compared as raw strings, and null counts as a distinct value.
    """
    columns = [name for name in EMPLOYEE_COLUMNS if name != KEY]
    versions = drop_blank_keys(employees, KEY).groupBy(KEY, *columns)
    versions = versions.agg(
        F.count("*").alias("n_rows"), F.min(LOAD_ORDER).alias("kept_seq")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicts = versions.groupBy(KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("kept_seq").alias("kept_seq"),
        array_compact(
            array(*[when(has_conflict(name), name) for name in columns])
        ).alias("differing_columns"),
    )
    return conflicts.where(col("n_versions") > 1)


def find_lost_to_duplicates(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find emails in each source for which deduplication keeps an invalid first row over a later valid one."""
    is_valid = col("fault").isNull()
    per_email = drop_blank_keys(_validate_source_rows(sources, rules), KEY).groupBy(
        "source_table", KEY
    )
    per_email = per_email.agg(
        F.min(LOAD_ORDER).alias("kept_seq"),
        F.min(when(is_valid, col(LOAD_ORDER))).alias("first_valid_seq"),
        count_if(is_valid).alias("n_valid"),
    )
    return per_email.where(col("first_valid_seq") > col("kept_seq"))


def profile_columns(sources: Sources) -> DataFrame:
    """Profile every source column except the load order, with values cast to strings.

    Returns one row per column with its row, null, blank and exact distinct counts, maximum length and most
    frequent value.
    """
    value_dfs = []
    for name, source in sources.items():
        columns = [column for column in source.columns if column != LOAD_ORDER]
        string_df = source.select(*[col(column).cast("string") for column in columns])
        # Add a zero-weight placeholder row per column so that empty tables still appear in the profile.
        placeholder_df = source.sparkSession.range(1).select(
            explode(lit(columns)).alias("column_name")
        )
        for df, weight in (
            (string_df.unpivot([], columns, "column_name", "value"), 1),
            (placeholder_df, 0),
        ):
            value_dfs.append(
                df.withColumns({"source_table": lit(name), "weight": lit(weight)})
            )
    counts = (
        union_all(value_dfs)
        .groupBy("source_table", "column_name", "value")
        .agg(F.sum("weight").alias("n"))
    )
    value, frequency = col("value"), col("n")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("fewest"), value))
    )
    return counts.groupBy("source_table", "column_name").agg(
        F.sum(frequency).alias("n_rows"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("n_null"),
        F.sum(when(trim(value) == "", frequency).otherwise(0)).alias("n_blank"),
        F.count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["fewest"]).alias("top_count"),
    )


def check_titles(employees: DataFrame, titles: DataFrame) -> DataFrame:
    """Return employees whose title is missing, not in the catalog, or cataloged under another department."""
    catalog = titles.select("puesto", col("departamento").alias("listed_under"))
    employees = employees.select(KEY, "departamento", "puesto")
    if catalog.count() <= _CATALOG_BROADCAST_ROWS:
        joined = employees.join(broadcast(catalog), "puesto", "left")
    else:
        joined = lookup_join(employees, catalog, ["puesto"], [KEY], "left")
    problem = (
        when(is_blank("puesto"), "missing_title")
        .when(col("listed_under").isNull(), "unknown_title")
        .otherwise("wrong_department")
    )
    matches_catalog = col("listed_under").isNotNull() & col("listed_under").eqNullSafe(
        col("departamento")
    )
    expected_department = when(
        problem == "wrong_department", col("listed_under")
    ).alias("expected_departamento")
    return joined.where(~matches_catalog).select(
        *employees.columns, problem.alias("problem"), expected_department
    )


def _validate_source_rows(sources: Sources, rules: Rules) -> DataFrame:
    """Return the source table, load order, email and :func:`numeric_rejection_reason` for every source row."""
    ranges = {
        EMPLOYEES: rules.employee_ranges,
        ASSIGNMENTS: rules.assignment_ranges,
        REVIEWS: {},
    }
    reasons = {
        name: numeric_rejection_reason(ranges[name]).alias("fault") for name in sources
    }
    return union_all(
        cast_integer_columns(source).select(
            lit(name).alias("source_table"), LOAD_ORDER, KEY, reasons[name]
        )
        for name, source in sources.items()
    )


def _emails_by_source(sources: Sources, rules: Rules) -> DataFrame:
    """Return one row per email with a summary struct per source, null where the source lacks the email.

    Each struct holds the load order and rejection reason of the email's first row, plus its row count.
    """
    summaries = []
    for name in sources:
        seq = when(col("source_table") == name, col(LOAD_ORDER))
        min_seq = F.min(seq)
        reasons = [
            when(min_seq == F.min(when(col("fault") == reason, seq)), reason)
            for reason in ("bad_number", "out_of_range")
        ]
        summary = struct(
            min_seq.alias(LOAD_ORDER),
            coalesce(*reasons).alias("fault"),
            F.count(seq).alias("n_rows"),
        )
        summaries.append(when(min_seq.isNotNull(), summary).alias(name))
    return _validate_source_rows(sources, rules).groupBy(KEY).agg(*summaries)


def _is_valid_in_source(name: str) -> Column:
    return is_not_blank(KEY) & col(name).isNotNull() & col(name)["fault"].isNull()


def _reaches_mart(sources: Sources) -> Column:
    return reduce(and_, map(_is_valid_in_source, sources))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's row count after each stage of the mart job."""
    return count_funnel(Tables(spark, data_dir).sources)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows rejected by the mart job to a quarantine table and list them with their rejection reasons."""
    rejected = find_rejected_rows(Tables(spark, data_dir).sources)
    quarantined = write_parquet(
        rejected, output or make_scratch_path(spark, "rejected")
    )
    return quarantined.select("source_table", LOAD_ORDER, KEY, "reason")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails that are missing from one or two of the three sources."""
    return count_emails(Tables(spark, data_dir).sources).where(
        least(*COUNT_NAMES.values()) == 0
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with conflicting duplicates, where deduplication order affects the result."""
    return find_conflicts(Tables(spark, data_dir).employees)


def employees_lost_to_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees excluded from the mart because deduplication keeps an invalid row over a valid one."""
    return find_lost_to_duplicates(Tables(spark, data_dir).read(EMPLOYEES, ASSIGNMENTS))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three sources before a run."""
    return profile_columns(Tables(spark, data_dir).sources)


def title_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees whose job title does not match the title catalog."""
    tables = Tables(spark, data_dir)
    return check_titles(staff(tables.employees), tables.table(TITLES))
