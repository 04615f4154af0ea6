"""The employee mart: one row per employee, joined from employees, project assignments and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit

from plantilla.functions.parsing import parse_iso_date
from plantilla.functions.text import normalize_email
from plantilla.operators.clean import (
    dedup_by_key,
    distinct_rows,
    drop_blank_keys,
    filter_positive,
)
from plantilla.operators.columns import require_inputs
from plantilla.operators.joins import join_sources
from plantilla.operators.query import filter_equals, preview
from plantilla.operators.shape import (
    band_column,
    copy_column,
    drop_columns,
    project_columns,
)
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import (
    bookings,
    keep_first_row_per_email,
    staff,
    cast_integer_columns,
    valid_assignments,
    valid_employees,
)
from plantilla.rules import DEFAULT_RULES, Rules
from plantilla.schemas import (
    ASSIGNMENT_COLUMNS,
    EMPLOYEE_COLUMNS,
    KEY,
    LOAD_ORDER,
    REVIEW_COLUMNS,
    TOP_RATING,
)
from plantilla.sources.tables import EMPLOYEES, Tables


def build_mart(
    employees: DataFrame,
    assignments: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate each source to its first row per email, validate it, and inner-join the three sources on email.

    Each source is shuffled once, by email, and the joins reuse that partitioning. Strings pass through unchanged.
    """
    staff_df, *other_dfs = _clean_sources(employees, assignments, reviews, rules)
    mart = project_columns(
        add_derived_columns(join_sources(staff_df, other_dfs, KEY), rules),
        rules.mart_columns,
    )
    return mart.withColumnsRenamed(rules.published_names)


def build_mart_of_all_staff(
    employees: DataFrame,
    assignments: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart with left joins to keep all valid employees, adding ``has_assignment`` and ``has_review``."""
    staff_df, assigned, reviewed = _clean_sources(
        employees, assignments, reviews, rules
    )
    other_dfs = [
        assigned.withColumn("has_assignment", lit(True)),
        reviewed.withColumn("has_review", lit(True)),
    ]
    joined = add_derived_columns(join_sources(staff_df, other_dfs, KEY, "left"), rules)
    flags = [
        col(flag).isNotNull().alias(flag) for flag in ("has_assignment", "has_review")
    ]
    return joined.select(*rules.mart_columns, *flags).withColumnsRenamed(
        rules.published_names
    )


def build_consolidated_mart(
    employees: DataFrame,
    assignments: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a mart that retains more source data than :func:`build_mart`.

    Emails are normalised and rows are validated before deduplication. Each employee gets their latest valid record,
    total hours across all projects and latest review; undated reviews are treated as the oldest.
    """
    employees, assignments, reviews = (
        drop_blank_keys(source, KEY).withColumn(KEY, normalize_email(KEY))
        for source in (employees, assignments, reviews)
    )
    load_order_desc = desc(LOAD_ORDER)
    staff_df = dedup_by_key(
        valid_employees(employees, rules), [KEY], [load_order_desc]
    ).select(*EMPLOYEE_COLUMNS)
    assignment_totals = (
        valid_assignments(assignments, rules)
        .groupBy(KEY)
        .agg(
            F.sum("horas_trabajadas").alias("total_horas"),
            count_distinct("proyecto").alias("n_proyectos"),
        )
    )
    latest = dedup_by_key(
        reviews,
        [KEY],
        [parse_iso_date("fecha_ultima_evaluacion").desc_nulls_last(), load_order_desc],
    )
    ratings = latest.select(KEY, "rendimiento", "fecha_ultima_evaluacion")
    return add_salary_band(
        join_sources(staff_df, [assignment_totals, ratings], KEY), rules
    )


def add_salary_band(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return band_column(
        df, "sueldo", "categoria_sueldo", rules.salary_bands, rules.top_salary_band
    )


def add_derived_columns(joined: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``nivel_rendimiento``, a copy of the rating, and ``categoria_sueldo``, the salary band."""
    derived = add_salary_band(
        copy_column(joined, "rendimiento", "nivel_rendimiento"), rules
    )
    return drop_columns(derived, ["rendimiento"]) if rules.drop_rating else derived


def attach_employees(
    assignments: DataFrame, employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join valid bookings to valid employees, adding the employee's name, department, title and salary."""
    detail_cols = ("nombre", "departamento", "puesto", "sueldo")
    staff_df = staff(employees, rules).select(KEY, *detail_cols)
    joined = lookup_join(
        bookings(assignments, rules), staff_df, [KEY], spread_by=[LOAD_ORDER]
    )
    return joined.select(LOAD_ORDER, *ASSIGNMENT_COLUMNS, *detail_cols)


def _clean_sources(
    employees: DataFrame, assignments: DataFrame, reviews: DataFrame, rules: Rules
) -> list[DataFrame]:
    require_inputs(
        {
            "employees": (employees, EMPLOYEE_COLUMNS),
            "assignments": (assignments, ASSIGNMENT_COLUMNS),
            "reviews": (reviews, REVIEW_COLUMNS),
        }
    )
    return [
        staff(employees, rules).select(*EMPLOYEE_COLUMNS),
        valid_assignments(
            keep_first_row_per_email(cast_integer_columns(assignments), rules), rules
        ).select(*ASSIGNMENT_COLUMNS),
        keep_first_row_per_email(reviews, rules).select(*REVIEW_COLUMNS),
    ]


def employee_mart(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean the three sources and join them into the employee mart."""
    return build_mart(*Tables(spark, data_dir).sources.values(), rules)


def employee_mart_all_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart without losing employees who have no assignment or no review."""
    return build_mart_of_all_staff(*Tables(spark, data_dir).sources.values())


def employee_mart_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from normalised emails, summed hours and the latest review."""
    return build_consolidated_mart(*Tables(spark, data_dir).sources.values())


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees in the mart with the top rating."""
    return filter_equals(
        employee_mart(spark, data_dir), "nivel_rendimiento", TOP_RATING
    )


def assignment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every valid booking with employee details. The mart keeps only the first booking per employee."""
    tables = Tables(spark, data_dir)
    return attach_employees(tables.assignments, tables.employees)


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the employee export's integer columns and keep rows with a positive salary, with no other validation."""
    export = Tables(spark, data_dir).stored(EMPLOYEES)
    available_cols = [
        name for name in (LOAD_ORDER, *EMPLOYEE_COLUMNS) if name in export.columns
    ]
    return filter_positive(
        cast_integer_columns(export.select(*available_cols)), "sueldo"
    )


def distinct_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate assignments, ignoring load order."""
    return distinct_rows(Tables(spark, data_dir).assignments, ASSIGNMENT_COLUMNS)


def preview_assignments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview the first raw assignments in load order, to spot-check a load."""
    return preview(Tables(spark, data_dir).assignments, n, [LOAD_ORDER])
