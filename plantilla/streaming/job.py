"""Shared support for streaming jobs: checkpointing, batch ids and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from plantilla.session import SETTINGS, STATE_STORE_SETTING


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder`` and resume from there.

    After a restart, Spark replays the unfinished batch with the same rows and batch id. :meth:`commit` is idempotent:
    it writes under that id, so the retry overwrites any output from the first attempt.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformation."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`plan`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes the available data and stops, or triggers every ``interval`` if given.

        ``interval`` is a processing-time string such as ``'1 minute'``.
        """
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        if self.spark.conf.get(STATE_STORE_SETTING, None):
            return writer.start()
        # State never expires in these jobs, so avoid Spark's default state store, which keeps it on the heap.
        self.spark.conf.set(STATE_STORE_SETTING, SETTINGS[STATE_STORE_SETTING])
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(STATE_STORE_SETTING)

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` in its first batch only. Requires the ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation merges them
    before the shuffle. A combination is new if all of its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(*columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).where("_is_new").drop("_is_new")
