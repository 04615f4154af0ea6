"""Streaming jobs for employee file ingestion, the employee mart and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_date, when
from pyspark.sql.types import LongType, StructType

from plantilla.functions.text import is_blank
from plantilla.operators.clean import drop_blank_keys, within_ranges
from plantilla.operators.joins import union_all
from plantilla.plans.changes import EmployeeTable
from plantilla.plans.cleansed import has_left, cast_integer_columns, valid_employees
from plantilla.plans.ingest import accepted, employee_records, rejected_lines
from plantilla.plans.mart import add_derived_columns
from plantilla.plans.quality import numeric_rejection_reason
from plantilla.rules import DEFAULT_RULES
from plantilla.schemas import (
    ASSIGNMENT_COLUMNS,
    CHANGE_COLUMNS,
    EMPLOYEE_COLUMNS,
    KEY,
    LOAD_ORDER,
    MART_COLUMNS,
    REVIEW_COLUMNS,
    text_schema,
    typed_schema,
)
from plantilla.sources.batches import DELETED, BatchLog, KeyedTable, RunningTotals
from plantilla.sources.landing import MAX_WHOLE_BYTES, with_csv_contents
from plantilla.sources.tables import (
    ASSIGNMENTS,
    CHANGES,
    EMPLOYEE_FILES,
    EMPLOYEES,
    REVIEWS,
    Tables,
)
from plantilla.streaming.inputs import DEFAULT_BATCHES, replay_table
from plantilla.streaming.job import StreamJob, deduplicate_stream
from plantilla.workspace import Scratch, make_scratch_path

LATENESS_THRESHOLD = "168 HOURS"


class EmployeeFileLoader(StreamJob):
    """Appends valid records from landed employee files to a table and rejected records to ``quarantine``.

    The input is a stream of landing-table rows or a watched folder. For a watched folder, files larger than
    ``max_whole_bytes`` are split across multiple tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_whole_bytes: int = MAX_WHOLE_BYTES
    ):
        super().__init__(spark, folder)
        self.max_whole_bytes = max_whole_bytes
        self.records = BatchLog(
            spark,
            f"{folder}/records",
            typed_schema(EMPLOYEE_COLUMNS, archivo_id=LongType()),
        )
        rejected_schema = StructType.fromDDL(
            "archivo_id long, ruta string, position int, line string, reason string"
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", rejected_schema)

    def plan(self, files: DataFrame) -> DataFrame:
        return files

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        reasons = when(is_blank(KEY), "blank_email"), numeric_rejection_reason(
            DEFAULT_RULES.employee_ranges
        )
        with Scratch(self.spark, "uploads") as scratch:
            records = cast_integer_columns(
                employee_records(
                    with_csv_contents(batch_df, scratch, self.max_whole_bytes)
                )
            )
            validated = records.withColumn(
                "reason", coalesce("reason", *reasons)
            ).persist()
            try:
                self.quarantine.write(rejected_lines(validated), batch_id)
                self.records.write(accepted(validated), batch_id)
            finally:
                validated.unpersist()

    def read(self) -> DataFrame:
        return self.records.read()


class StreamingMart(StreamJob):
    """Incrementally maintains the mart so that it matches the batch job's output for the rows received so far.

    For each email, the state holds the row with the lowest load order from each source, whether valid or not. The
    three rows can therefore arrive arbitrarily far apart. A late row with a lower load order replaces the stored one,
    and deletes the employee from the mart if it is invalid.
    """

    output_mode = "update"
    _PARTS = {
        "employee": EMPLOYEE_COLUMNS,
        "assignment": ASSIGNMENT_COLUMNS,
        "review": REVIEW_COLUMNS,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/mart", typed_schema(MART_COLUMNS), [KEY]
        )

    def plan(
        self, employees: DataFrame, assignments: DataFrame, reviews: DataFrame
    ) -> DataFrame:
        streams = []
        for source_df, (source, columns) in zip(
            (employees, assignments, reviews), self._PARTS.items()
        ):
            record = struct(LOAD_ORDER, *[name for name in columns if name != KEY])
            streams.append(
                cast_integer_columns(drop_blank_keys(source_df, KEY)).select(
                    KEY, record.alias(source)
                )
            )
        return (
            union_all(streams)
            .groupBy(KEY)
            .agg(*[F.min(source).alias(source) for source in self._PARTS])
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        complete = batch_df.dropna(subset=list(self._PARTS)).select(
            KEY, *[f"{source}.*" for source in self._PARTS]
        )
        is_valid = within_ranges(
            DEFAULT_RULES.employee_ranges | DEFAULT_RULES.assignment_ranges
        )
        self.table.upsert(
            add_derived_columns(complete.drop(LOAD_ORDER)).withColumn(
                DELETED, ~is_valid
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class StreamingHeadcount(StreamJob):
    """Maintains headcount and payroll per department while merging the change feed into the employee table.

    Each change subtracts the employee's previous record from the totals and adds the new one, so transfers leave no
    stale counts in the old department and no batch needs a full recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str, employees: DataFrame):
        super().__init__(spark, folder)
        self.employees = EmployeeTable(spark, f"{folder}/employees")
        schema = StructType.fromDDL(
            "departamento string, n_employees long, total_sueldo long"
        )
        self.totals = RunningTotals(spark, f"{folder}/totals", schema, ["departamento"])
        self.employees.initialize(employees)
        if not self.totals.is_started():
            self.totals.add(self._contributions(self.employees.read(), 1), -1)

    def plan(self, changes: DataFrame) -> DataFrame:
        return changes

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark, "merge") as scratch:
            applied = self.employees.merge(batch_df, scratch, batch_id)
            new, old = (
                records.where(~has_left())
                for records in (applied, applied.select("previous.*"))
            )
            self.totals.add(
                union_all([self._contributions(new, 1), self._contributions(old, -1)]),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.totals.read()

    @staticmethod
    def _contributions(records: DataFrame, sign: int) -> DataFrame:
        return valid_employees(records).select(
            "departamento",
            lit(sign).alias("n_employees"),
            (col("sueldo") * sign).alias("total_sueldo"),
        )


class DailyChanges(StreamJob):
    """Counts deduplicated changes by effective date and operation, and also logs those over a week late to ``late``.

    Lateness compares a change's received and effective timestamps, so it does not depend on batch boundaries. The
    state holds no personal data: full late records bypass it and are written in the batch where their id is first seen.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata_ddl = "cambio_id long, operacion string, vigente_desde timestamp_ntz, recibido timestamp_ntz"
        change_schema = StructType(
            [*StructType.fromDDL(metadata_ddl), *text_schema(EMPLOYEE_COLUMNS)]
        )
        self.late = BatchLog(spark, f"{folder}/late", change_schema)
        totals_schema = StructType.fromDDL(
            "change_day date, operacion string, n_on_time long, n_late long"
        )
        self.totals = RunningTotals(
            spark, f"{folder}/totals", totals_schema, ["change_day", "operacion"]
        )

    def plan(self, changes: DataFrame) -> DataFrame:
        is_late = col("recibido") > col("vigente_desde") + expr(
            f"INTERVAL {LATENESS_THRESHOLD}"
        )
        facts = changes.where(col("vigente_desde").isNotNull()).select(
            "cambio_id",
            "operacion",
            to_date("vigente_desde").alias("change_day"),
            is_late.eqNullSafe(True).alias("is_late"),
        )
        late_records = changes.where(is_late).select(
            struct(*CHANGE_COLUMNS).alias("record")
        )
        return union_all([deduplicate_stream(facts, facts.columns), late_records])

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = {
            "n_on_time": (~col("is_late")).cast("long"),
            "n_late": col("is_late").cast("long"),
        }
        with Scratch(self.spark, "changes") as scratch:
            batch_df = scratch.keep(batch_df)
            new_facts = batch_df.where(col("record").isNull())
            late_records = (
                batch_df.where(col("record").isNotNull()).select("record.*").distinct()
            )
            self.late.write(
                late_records.join(new_facts.where("is_late"), "cambio_id", "left_semi"),
                batch_id,
            )
            self.totals.add(new_facts.withColumns(counts), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


def stream_employee_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load employee files as they land, appending each valid record exactly once."""
    output = output or make_scratch_path(spark, "employee_files")
    return EmployeeFileLoader(spark, output).run(
        replay_table(Tables(spark, data_dir), EMPLOYEE_FILES, output, batches)
    )


def stream_employee_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the mart from the employee, assignment and review streams."""
    tables, output = Tables(spark, data_dir), output or make_scratch_path(
        spark, "live_mart"
    )
    streams = [
        replay_table(tables, name, output, batches)
        for name in (EMPLOYEES, ASSIGNMENTS, REVIEWS)
    ]
    return StreamingMart(spark, output).run(*streams)


def stream_headcount(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each department's headcount and payroll from a stream of hires, transfers, raises and exits."""
    tables = Tables(spark, data_dir)
    output = output or make_scratch_path(spark, "live_headcount")
    return StreamingHeadcount(spark, output, tables.employees).run(
        replay_table(tables, CHANGES, output, batches)
    )


def stream_daily_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count changes per day as they stream in, logging late-arriving changes separately."""
    output = output or make_scratch_path(spark, "daily_changes")
    return DailyChanges(spark, output).run(
        replay_table(Tables(spark, data_dir), CHANGES, output, batches)
    )
