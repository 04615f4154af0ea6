"""Individual steps of the mart job, for inspecting each transformation in isolation."""

from pyspark.sql import DataFrame, SparkSession

from plantilla.operators.clean import (
    distinct_rows,
    drop_blank_keys,
    filter_positive,
    filter_ranges,
)
from plantilla.operators.joins import join_on_key, join_sources
from plantilla.operators.query import count_by, filter_equals, preview, preview_matching
from plantilla.operators.shape import (
    copy_column,
    drop_columns,
    project_columns,
    rename_columns,
)
from plantilla.plans.cleansed import (
    keep_first_row_per_email,
    staff,
    cast_integer_columns,
    valid_assignments,
)
from plantilla.plans.mart import add_salary_band, employee_mart
from plantilla.rules import DEFAULT_RULES
from plantilla.schemas import CSV_HEADERS, KEY, LOAD_ORDER, LOW_RATING
from plantilla.sources.tables import Tables


def first_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate assignments by email, keeping the first row in load order even if it is invalid."""
    return keep_first_row_per_email(Tables(spark, data_dir).assignments)


def keyed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with a blank email."""
    return drop_blank_keys(Tables(spark, data_dir).reviews, KEY)


def typed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast salary and tenure to integers. Unparseable values become null."""
    return cast_integer_columns(Tables(spark, data_dir).employees)


def employees_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep employee rows whose salary and tenure are within bounds."""
    return filter_ranges(
        typed_employees(spark, data_dir), DEFAULT_RULES.employee_ranges
    )


def assignments_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep assignments whose hours are within bounds."""
    return valid_assignments(Tables(spark, data_dir).assignments)


def worked_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep assignments with a positive number of hours worked."""
    return filter_positive(Tables(spark, data_dir).assignments, "horas_trabajadas")


def employees_with_csv_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename employee columns to match the CSV export headers."""
    return rename_columns(Tables(spark, data_dir).employees, CSV_HEADERS)


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select name, email, department and title from the cleansed employee rows."""
    return project_columns(
        staff(Tables(spark, data_dir).employees),
        ["nombre", KEY, "departamento", "puesto"],
    )


def staff_with_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleansed employee row to its first assignment, if that assignment is valid."""
    tables = Tables(spark, data_dir)
    assignments = valid_assignments(keep_first_row_per_email(tables.assignments))
    return join_on_key(
        staff(tables.employees).drop(LOAD_ORDER), assignments.drop(LOAD_ORDER), KEY
    )


def joined_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the three sources by email and join them without numeric validation."""
    base, *others = (
        keep_first_row_per_email(source).drop(LOAD_ORDER)
        for source in Tables(spark, data_dir).sources.values()
    )
    return join_sources(base, others, KEY)


def reviews_with_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the performance level to every review."""
    return copy_column(
        Tables(spark, data_dir).reviews, "rendimiento", "nivel_rendimiento"
    )


def staff_with_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the salary band to the cleansed employee rows."""
    return add_salary_band(staff(Tables(spark, data_dir).employees))


def mart_without_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart without the free-text feedback column."""
    return drop_columns(employee_mart(spark, data_dir), ["feedback_ultimo_mes"])


def low_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews that exactly match the lowest rating."""
    return filter_equals(Tables(spark, data_dir).reviews, "rendimiento", LOW_RATING)


def project_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct roles for each project."""
    return distinct_rows(Tables(spark, data_dir).assignments, ["proyecto", "rol"])


def headcount_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees in the mart by job title."""
    return count_by(employee_mart(spark, data_dir), ["puesto"], "n_employees")


def preview_employees(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` raw employee rows in load order."""
    return preview(Tables(spark, data_dir).employees, n, [LOAD_ORDER])


def low_performers_preview(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the first ``n`` employees in the mart with the lowest rating, ordered by email."""
    return preview_matching(
        employee_mart(spark, data_dir), "nivel_rendimiento", LOW_RATING, n, [KEY]
    )
