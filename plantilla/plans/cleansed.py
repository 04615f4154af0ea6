"""Cleansed views of the raw tables, used as inputs to the mart and all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from plantilla.functions.parsing import parse_iso_date
from plantilla.functions.text import is_not_blank
from plantilla.operators.clean import (
    cast_int_if_present,
    dedup_by_key,
    drop_blank_keys,
    filter_positive,
    filter_range_if_present,
    filter_ranges,
)
from plantilla.operators.joins import union_all
from plantilla.rules import DEFAULT_RULES, Rules
from plantilla.schemas import (
    EDITS,
    EMPLOYEE_COLUMNS,
    INTEGER_COLUMNS,
    JOINS,
    KEY,
    LEAVES,
    LOAD_ORDER,
    RATINGS,
)

CHANGE_ORDER = ("vigente_desde", "cambio_id")


def keep_first_row_per_email(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the first-loaded row for each non-blank email. Matching is case- and whitespace-sensitive."""
    order_by = [name for name in rules.load_order if name in df.columns]
    return dedup_by_key(drop_blank_keys(df, KEY), [KEY], order_by)


def cast_integer_columns(df: DataFrame) -> DataFrame:
    """Cast the salary, tenure and hours columns to integers, if present."""
    return cast_int_if_present(df, INTEGER_COLUMNS)


def valid_employees(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast the integer columns and keep active employees whose salary and tenure are in range."""
    return filter_positive(
        filter_ranges(cast_integer_columns(employees), rules.employee_ranges), "sueldo"
    )


def valid_assignments(
    assignments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast the integer columns and keep assignments whose hours are in range."""
    return filter_range_if_present(
        cast_integer_columns(assignments), "horas_trabajadas", *rules.hours
    )


def staff(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per employee. The first row is chosen before it is checked, so a bad first row loses the person."""
    # Cast before the window so each number is parsed once. A later cast would be inlined into every filter.
    return valid_employees(
        keep_first_row_per_email(cast_integer_columns(employees), rules), rules
    )


def bookings(assignments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all assignments with a non-blank email and valid hours, including duplicates."""
    return valid_assignments(drop_blank_keys(assignments, KEY), rules)


def project_bookings(assignments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the :func:`bookings` with a non-blank project."""
    return drop_blank_keys(bookings(assignments, rules), "proyecto")


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-blank email and a parseable date, which is added as ``review_date``."""
    parsed = drop_blank_keys(reviews, KEY).withColumn(
        "review_date", parse_iso_date("fecha_ultima_evaluacion")
    )
    return parsed.where(col("review_date").isNotNull())


def is_rated() -> Column:
    """Return whether a review's rating exactly matches one of the four valid ratings. Never null."""
    return col("rendimiento").isNotNull() & col("rendimiento").isin(*RATINGS)


def rating_history(reviews: DataFrame) -> DataFrame:
    """Return the last-loaded rating per email and day, so rows per email are bounded by the number of days."""
    rated = dated_reviews(reviews.where(is_rated()))
    return dedup_by_key(rated, [KEY, "review_date"], [desc(LOAD_ORDER)]).select(
        KEY, "review_date", "rendimiento"
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a known operation, an effective time and an email. Redeliveries are not deduplicated."""
    is_known_operation = col("operacion").isin(JOINS, EDITS, LEAVES)
    return changes.where(
        is_known_operation & col("vigente_desde").isNotNull() & is_not_blank(KEY)
    )


def has_left() -> Column:
    """Return whether a record is an exit event. False for export rows, which have no operation."""
    return col("operacion").eqNullSafe(LEAVES)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per email by effective time, regardless of arrival order or redeliveries."""
    return dedup_by_key(
        valid_changes(changes), [KEY], [desc(name) for name in CHANGE_ORDER]
    )


def employee_events(
    employees: DataFrame, changes: DataFrame, period: Column
) -> DataFrame:
    """Union the export with the change feed and deduplicate to one raw record per email and ``period``.

    The latest change takes precedence, and any change overrides the export. Within the export, the first row is kept.
    Export rows have a null ``vigente_desde``.
    """
    records = union_all(
        [drop_blank_keys(employees, KEY), valid_changes(changes)]
    ).withColumn("_period", period)
    order_by = [*[desc_nulls_last(name) for name in CHANGE_ORDER], LOAD_ORDER]
    return dedup_by_key(records, [KEY, "_period"], order_by).drop("_period")


def current_employees(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one raw record per email: its latest change, or else its first export row. Leavers are excluded."""
    return (
        employee_events(employees, changes, lit("all time"))
        .where(~has_left())
        .select(*EMPLOYEE_COLUMNS)
    )
