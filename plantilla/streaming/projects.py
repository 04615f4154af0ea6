"""Streaming jobs for project assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from plantilla.plans.cleansed import bookings
from plantilla.schemas import LOAD_ORDER
from plantilla.sources.batches import KeyedTable
from plantilla.sources.tables import ASSIGNMENTS, Tables
from plantilla.streaming.inputs import DEFAULT_BATCHES, replay_table
from plantilla.streaming.job import StreamJob
from plantilla.workspace import make_scratch_path


class ProjectHours(StreamJob):
    """Maintains booking counts and hours per project and role. Each batch upserts only the totals that it changes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(
            "proyecto string, rol string, n_bookings long, total_horas long, last_seq long"
        )
        self.table = KeyedTable(spark, f"{folder}/totals", schema, ["proyecto", "rol"])

    def plan(self, assignments: DataFrame) -> DataFrame:
        return (
            bookings(assignments)
            .groupBy("proyecto", "rol")
            .agg(
                count("*").alias("n_bookings"),
                F.sum("horas_trabajadas").alias("total_horas"),
                F.max(LOAD_ORDER).alias("last_seq"),
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_project_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running totals of hours per project and role as assignments stream in."""
    output = output or make_scratch_path(spark, "project_hours")
    return ProjectHours(spark, output).run(
        replay_table(Tables(spark, data_dir), ASSIGNMENTS, output, batches)
    )
