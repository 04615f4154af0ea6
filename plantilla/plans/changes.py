"""Apply the change feed to stored tables. The feed contains late, out-of-order and duplicate events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when
from pyspark.sql.types import StructType

from plantilla.functions.text import empty_as_null
from plantilla.functions.times import epoch_seconds, moment
from plantilla.operators.joins import join_sources, union_all
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import (
    CHANGE_ORDER,
    current_employees,
    keep_first_row_per_email,
    has_left,
    get_latest_changes,
    staff,
    valid_assignments,
    valid_employees,
)
from plantilla.plans.mart import build_mart
from plantilla.plans.publish import mart_table
from plantilla.schemas import (
    EMPLOYEE_COLUMNS,
    KEY,
    LOAD_ORDER,
    MART_PARTITION,
    TRACKED_COLUMNS,
    text_schema,
)
from plantilla.sources.batches import KeyedTable
from plantilla.sources.partitioned import PartitionedTable
from plantilla.sources.tables import Tables
from plantilla.workspace import Scratch, materialize, make_scratch_path

PUBLISHED_UNTIL = datetime(2026, 1, 1)


class EmployeeTable:
    """The stored employee table: one raw record per email, with the latest change applied to it.

    An employee's exit is stored as a tombstone, hidden from readers, so that a late-arriving older change cannot
    restore the record. Merging is therefore order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        change_schema = StructType.fromDDL(
            "cambio_id long, vigente_desde timestamp_ntz, operacion string"
        )
        self._schema = StructType([*text_schema(EMPLOYEE_COLUMNS), *change_schema])
        self._table = KeyedTable(spark, path, self._schema, [KEY])

    def initialize(self, employees: DataFrame) -> None:
        """Initialize the table from the employee export, unless it already exists."""
        null_change_cols = {
            name: lit(None)
            for name in self._schema.names
            if name not in EMPLOYEE_COLUMNS
        }
        self._table.initialize(
            keep_first_row_per_email(employees).withColumns(null_change_cols)
        )

    def merge(
        self, changes: DataFrame, scratch: Scratch, batch_id: int | None = None
    ) -> DataFrame:
        """Upsert the changes that are newer than the stored records; return them, each with the ``previous`` record.

        Only the buckets containing the batch's emails are read, and only changed rows are written. The
        result is valid for the lifetime of ``scratch``.
        """
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        incoming = scratch.keep(get_latest_changes(changes).select(*self._schema.names))
        existing = self._table.read(before=batch_id, near=incoming).join(
            incoming, KEY, "left_semi"
        )
        joined = incoming.join(
            existing.select(KEY, struct("*").alias("previous")), KEY, "left"
        )
        previous_version = struct(
            *[col("previous")[name].alias(name) for name in CHANGE_ORDER]
        )
        applied = scratch.keep(joined.where(struct(*CHANGE_ORDER) > previous_version))
        self._table.upsert(applied, batch_id)
        return applied

    def read(self) -> DataFrame:
        return (
            self._table.read().where(~has_left()).select(*EMPLOYEE_COLUMNS, "cambio_id")
        )


def split_by_arrival_time(changes: DataFrame, batches: int) -> list[DataFrame]:
    """Split the feed into ``batches`` arrival-time intervals of equal length."""
    arrival = epoch_seconds("recibido")
    min_arrival, max_arrival = changes.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return []
    batch_index = floor(
        (arrival - min_arrival) * batches / (max_arrival - min_arrival + 1)
    )
    return [changes.where(batch_index == index) for index in range(batches)]


def refresh_departments(
    table: PartitionedTable,
    assignments: DataFrame,
    reviews: DataFrame,
    changes: DataFrame,
    since: datetime,
) -> DataFrame:
    """Update a published mart with the changes received at or after ``since``; return the rewritten departments.

    Only employees whose latest change arrived in that period are rebuilt, and only partitions with changed rows
    are overwritten. The refresh is idempotent: a rerun rewrites nothing.
    """
    table.recover()
    with Scratch(table.spark, "refresh") as scratch:
        latest_changes = scratch.keep(
            get_latest_changes(changes).where(col("recibido") >= moment(since))
        )
        changed_keys = latest_changes.select(KEY)
        filtered_sources = [
            lookup_join(source, changed_keys, [KEY], [LOAD_ORDER], "left_semi")
            for source in (assignments, reviews)
        ]
        rebuilt = build_mart(latest_changes.where(~has_left()), *filtered_sources)
        new_rows = scratch.keep(
            rebuilt.withColumn(MART_PARTITION, empty_as_null(MART_PARTITION))
        )
        old_rows = table.scan().join(changed_keys, KEY, "left_semi")

        # Emails are unique on each side, so a row that appears on only one side has changed.
        changed_rows = (
            union_all([old_rows, new_rows])
            .groupBy(*new_rows.columns)
            .count()
            .where(col("count") == 1)
        )
        departments = materialize(
            changed_rows.select(MART_PARTITION).distinct(), "refreshed"
        )
        if not departments.isEmpty():
            merged = union_all(
                [table.scan().join(changed_keys, KEY, "left_anti"), new_rows]
            )
            table.replace_partitions(departments, table.restrict(merged, departments))
    return departments


def preview_mart_changes(
    employees: DataFrame, assignments: DataFrame, reviews: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the employees that the changes would add, remove or update in the mart, with old and new values."""
    record = struct(*[name for name in EMPLOYEE_COLUMNS if name != KEY])
    latest_changes = get_latest_changes(changes)
    old = staff(employees).select(KEY, record.alias("old"))
    new = valid_employees(latest_changes.where(~has_left())).select(
        KEY, record.alias("new")
    )
    changed_rows = join_sources(
        latest_changes.select(KEY), [old, new], KEY, "left"
    ).where(~col("old").eqNullSafe(col("new")))
    source_keys = [
        valid_assignments(keep_first_row_per_email(assignments)).select(KEY),
        reviews.select(KEY).distinct(),
    ]
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in TRACKED_COLUMNS
        for side in ("old", "new")
    ]
    return join_sources(changed_rows, source_keys, KEY).select(
        KEY, change_type.alias("difference"), *value_cols
    )


def upsert_employee_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change feed into the stored employee table in batches. An interrupted run is safe to retry."""
    tables = Tables(spark, data_dir)
    table = EmployeeTable(spark, output or make_scratch_path(spark, "employee_table"))
    table.initialize(tables.employees)
    for changes in split_by_arrival_time(tables.changes, batches):
        with Scratch(spark, "merge") as scratch:
            table.merge(changes, scratch)
    return table.read()


def refresh_mart_departments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    since: datetime = PUBLISHED_UNTIL,
) -> DataFrame:
    """Publish the mart with changes received before ``since``, then refresh the departments affected by later ones."""
    tables = Tables(spark, data_dir)
    table = mart_table(spark, output, database)
    snapshot = current_employees(
        tables.employees, tables.changes.where(col("recibido") < moment(since))
    )
    table.overwrite(build_mart(snapshot, tables.assignments, tables.reviews))
    refresh_departments(
        table, tables.assignments, tables.reviews, tables.changes, since
    )
    return table.read()


def mart_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change feed's effect on the mart before republishing."""
    tables = Tables(spark, data_dir)
    return preview_mart_changes(*tables.sources.values(), tables.changes)
