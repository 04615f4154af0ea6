"""Employee history from the change feed: SCD Type 2 versions, point-in-time lookups and workforce movement reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from plantilla.functions.parsing import parse_int
from plantilla.operators.clean import distinct_rows, within_ranges
from plantilla.operators.joins import union_all
from plantilla.operators.skew import HotKeys, lookup_join
from plantilla.operators.timelines import Timeline, as_of_join
from plantilla.plans.cleansed import (
    CHANGE_ORDER,
    dated_reviews,
    employee_events,
    has_left,
    cast_integer_columns,
    valid_changes,
)
from plantilla.plans.reviews import DEFAULT_REPORT_DATE
from plantilla.rules import DEFAULT_RULES
from plantilla.schemas import JOINS, KEY, LEAVES, LOAD_ORDER, TRACKED_COLUMNS
from plantilla.sources.files import write_parquet
from plantilla.sources.tables import Tables
from plantilla.workspace import materialize, make_scratch_path

_TOTAL_COLUMNS = ("n_employees", "total_sueldo")


def build_scd2_history(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each employee's department, title and raw salary string.

    Versions from the export have a null ``valid_from``. A change that alters no tracked column creates no version,
    and an exit closes the current one. If changes share an effective time, only the last is applied.
    """
    timeline, transitions = _find_state_transitions(employees, changes)
    if timeline.hot:
        transitions = materialize(transitions.drop("before"), "turns")
    is_active = col("state").isNotNull()
    versions = timeline.with_running_count(
        timeline.with_next_time(transitions, "valid_to"), is_active, "version_no"
    )
    return versions.where(is_active).select(
        KEY,
        col("version_no").cast("int"),
        "state.*",
        col("vigente_desde").alias("valid_from"),
        "valid_to",
    )


def attach_employee_as_of_review(
    reviews: DataFrame, employees: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add to each dated review the employee's ``status`` and, if active, their record as of the end of that day."""
    effective_date = to_date("vigente_desde")
    records = cast_integer_columns(
        employee_events(employees, changes, effective_date)
    ).select(
        KEY,
        effective_date.alias("review_date"),
        has_left().alias("left"),
        *TRACKED_COLUMNS,
    )
    valid_reviews = dated_reviews(reviews).select(
        LOAD_ORDER, KEY, "review_date", "rendimiento"
    )
    record = col("record")
    status = (
        when(record.isNull(), "unknown")
        .when(record["left"], "left")
        .otherwise("active")
    )
    as_of_cols = [
        when(~record["left"], record[name]).alias(name) for name in TRACKED_COLUMNS
    ]
    joined = as_of_join(
        valid_reviews, records, KEY, "review_date", spread_by=[LOAD_ORDER]
    )
    return joined.select(*valid_reviews.columns, status.alias("status"), *as_of_cols)


def count_turnover(changes: DataFrame) -> DataFrame:
    """Count joiners and leavers per department and effective month, with the cumulative net change."""
    operation = col("operacion")
    events = (
        valid_changes(changes)
        .where(operation.isin(JOINS, LEAVES))
        .withColumn("month_start", _effective_month())
    )
    monthly_counts = (
        distinct_rows(events, ["cambio_id", "operacion", "departamento", "month_start"])
        .groupBy("departamento", "month_start")
        .agg(
            count_if(operation == JOINS).alias("n_joined"),
            count_if(operation == LEAVES).alias("n_left"),
        )
    )
    window = Window.partitionBy("departamento").orderBy("month_start")
    return monthly_counts.withColumn(
        "net_to_date", F.sum(col("n_joined") - col("n_left")).over(window)
    )


def count_transfers(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate transfers, accompanying title changes and the mean raise per source and target department.

    The mean covers transfers where both salaries are valid. Leaving and later rejoining elsewhere is not a transfer.
    """
    _, transitions = _find_state_transitions(employees, changes)
    old, new = col("before"), col("state")
    transfers = transitions.where(
        old.isNotNull()
        & new.isNotNull()
        & ~old["departamento"].eqNullSafe(new["departamento"])
    )
    salaries = [parse_int(record["sueldo"]) for record in (old, new)]
    old_salary, new_salary = (
        when(salary.between(*DEFAULT_RULES.salary), salary) for salary in salaries
    )
    group_cols = old["departamento"].alias("from_departamento"), new[
        "departamento"
    ].alias("to_departamento")
    return transfers.groupBy(*group_cols).agg(
        count("*").alias("n_transfers"),
        count_if(~old["puesto"].eqNullSafe(new["puesto"])).alias("n_new_titles"),
        avg(new_salary - old_salary).alias("mean_raise"),
    )


def count_staff_by_month(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute headcount and payroll per department for the export (null month) and each month end of the feed.

    Totals are running sums of deltas: an employee's last record in a month is added and their previous record is
    subtracted, so the cost scales with the number of changes rather than employees times months.
    """
    records = cast_integer_columns(
        employee_events(employees, changes, _effective_month())
    )
    is_counted = ~has_left() & within_ranges(DEFAULT_RULES.employee_ranges)
    records = records.select(
        KEY,
        _effective_month().alias("month_start"),
        when(is_counted, struct("departamento", "sueldo")).alias("now"),
    )
    lagged = records.withColumn(
        "before", lag("now").over(Window.partitionBy(KEY).orderBy("month_start"))
    )
    row_deltas = lagged.select(
        "month_start",
        inline(array(_totals_delta("now", 1), _totals_delta("before", -1))),
    )
    deltas = row_deltas.groupBy("departamento", "month_start").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    deltas = materialize(deltas, "moves")

    # The number of months is bounded, so it is safe to generate the full range for each department.
    start, end = (
        lit(month).cast("date")
        for month in deltas.agg(F.min("month_start"), F.max("month_start")).first()
    )
    calendar = explode(sequence(start, end, expr("INTERVAL 1 MONTH"))).alias(
        "month_start"
    )
    gap_filled = union_all(
        [
            deltas,
            deltas.select("departamento").distinct().select("departamento", calendar),
        ]
    )
    window = Window.partitionBy("departamento").orderBy("month_start")
    totals = gap_filled.groupBy("departamento", "month_start").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    return totals.withColumns(
        {name: F.sum(name).over(window) for name in _TOTAL_COLUMNS}
    ).where("n_employees > 0")


def estimate_retention(
    changes: DataFrame, as_of: date, period_days: int = 30
) -> DataFrame:
    """Estimate a Kaplan-Meier retention curve per department from each joiner's first employment spell.

    Survival is computed daily. Employees who have not left by ``as_of`` are right-censored on that date, so recent
    joiners do not inflate retention. Every period up to the longest tenure has a row: ``n_at_risk`` employees at its
    start, ``n_left`` exits during it, and the ``retained`` share at its end.
    """
    events = valid_changes(changes).where(to_date("vigente_desde") <= lit(as_of))
    first_event = F.min(struct(*CHANGE_ORDER, "departamento"))
    joiners = (
        events.where(col("operacion") == JOINS)
        .groupBy(KEY)
        .agg(first_event.alias("joined"))
    )
    hire_order = struct(*[col("joined")[name].alias(name) for name in CHANGE_ORDER])
    exits = lookup_join(
        events.where(has_left()).select(KEY, *CHANGE_ORDER),
        joiners,
        [KEY],
        ["cambio_id"],
    )
    first_exits = (
        exits.where(struct(*CHANGE_ORDER) > hire_order)
        .groupBy(KEY)
        .agg(F.min("vigente_desde").alias("left"))
    )

    tenure_days = datediff(
        coalesce(to_date("left"), lit(as_of)), to_date("joined.vigente_desde")
    )
    tenures = (
        joiners.join(first_exits, KEY, "left")
        .groupBy(
            col("joined.departamento").alias("departamento"), tenure_days.alias("day")
        )
        .agg(count("*").alias("n_ending"), count("left").alias("n_left"))
    )
    department_window = Window.partitionBy("departamento")
    period = (col("day") / period_days).cast("int")
    tenure_desc_window = department_window.orderBy(desc("day"))
    survival_rate = 1 - col("n_left") / F.sum("n_ending").over(tenure_desc_window)
    # Fill gaps: each tenure row also generates the empty periods since the next-shortest tenure.
    gap_start = least(
        coalesce(lead(period).over(tenure_desc_window) + 1, lit(0)), period
    )
    tenures = tenures.withColumns(
        {
            "survived": survival_rate,
            "own": period,
            "periods": sequence(gap_start, period),
        }
    )
    tenures = tenures.withColumn("period", explode("periods"))
    is_end_period = col("period") == col("own")
    periods = tenures.groupBy("departamento", "period").agg(
        *(
            F.sum(when(is_end_period, col(name)).otherwise(0)).alias(name)
            for name in ("n_ending", "n_left")
        ),
        product(when(is_end_period, col("survived")).otherwise(1)).alias("survived"),
    )
    at_risk = (
        F.sum("n_ending")
        .over(department_window.orderBy(desc("period")))
        .alias("n_at_risk")
    )
    retained = (
        product("survived").over(department_window.orderBy("period")).alias("retained")
    )
    return periods.select("departamento", "period", at_risk, "n_left", retained)


def _find_state_transitions(
    employees: DataFrame, changes: DataFrame
) -> tuple[Timeline, DataFrame]:
    """Return the timeline and the events whose tracked ``state`` differs from ``before``. Null means not employed."""
    timeline = Timeline(
        KEY, "vigente_desde", HotKeys.measure(valid_changes(changes), [KEY])
    )
    state = when(~has_left(), struct(*TRACKED_COLUMNS)).alias("state")
    events = employee_events(employees, changes, col("vigente_desde")).select(
        KEY, "vigente_desde", state
    )
    transitions = timeline.with_previous(events, "state", "before").where(
        ~col("state").eqNullSafe(col("before"))
    )
    return timeline, transitions


def _effective_month() -> Column:
    return trunc(to_date("vigente_desde"), "month")


def _totals_delta(record_col: str, sign: int) -> Column:
    """Return a record's signed contribution to its department's totals. A null record contributes nothing."""
    return struct(
        col(record_col)["departamento"].alias("departamento"),
        when(col(record_col).isNotNull(), sign).alias("n_employees"),
        (col(record_col)["sueldo"] * sign).alias("total_sueldo"),
    )


def employee_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each employee's department, title and salary."""
    tables = Tables(spark, data_dir)
    return write_parquet(
        build_scd2_history(tables.employees, tables.changes),
        output or make_scratch_path(spark, "history"),
    )


def salary_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with the employee's department, title and salary as of the review date."""
    tables = Tables(spark, data_dir)
    return attach_employee_as_of_review(
        tables.reviews, tables.employees, tables.changes
    )


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report joiners, leavers and the running net change of each department by month."""
    return count_turnover(Tables(spark, data_dir).changes)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transfers between departments and their mean raise."""
    tables = Tables(spark, data_dir)
    return count_transfers(tables.employees, tables.changes)


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each department's headcount and payroll at the end of every month."""
    tables = Tables(spark, data_dir)
    return count_staff_by_month(tables.employees, tables.changes)


def joiner_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report joiner retention by department."""
    return estimate_retention(Tables(spark, data_dir).changes, as_of)
