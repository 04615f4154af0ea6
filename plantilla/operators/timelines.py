"""Skew-tolerant window functions over each key's time-ordered events."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    nvl,
    spark_partition_id,
    struct,
)

from plantilla.operators.joins import union_all
from plantilla.operators.skew import SALT, HotKeys
from plantilla.workspace import materialize

TIME_BUCKET = "_piece"
_SUMMARY = "_summary"


@dataclass(frozen=True)
class Timeline:
    """Events partitioned by ``key`` and ordered by ``time``, which is unique within a key; nulls sort first.

    Without hot keys, a plain window is used. Otherwise events are range-partitioned into equal-sized buckets,
    regardless of their distribution in time. Each key and bucket is processed separately, and one summary row for each
    carries the window state across bucket boundaries. Results keep the ``_piece`` bucket column for the next step.
    """

    key: str
    time: str
    hot: HotKeys

    def with_previous(
        self, events: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the previous event's ``column``."""
        value_struct = struct(column)
        last_value = max_by(value_struct, struct(self.time))
        events = self._scan(
            events,
            output_col,
            lag(value_struct),
            last_value,
            lag(_SUMMARY).over(self._pieces),
            coalesce,
        )
        return events.withColumn(output_col, col(output_col)[column])

    def with_next_time(self, events: DataFrame, output_col: str) -> DataFrame:
        """Add the time of the next event."""
        next_bucket_start = lead(_SUMMARY).over(self._pieces)
        return self._scan(
            events,
            output_col,
            lead(self.time),
            F.min(self.time),
            next_bucket_start,
            coalesce,
        )

    def with_running_count(
        self, events: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        """Add a running count of the events that meet ``condition``, including the current one."""
        count = count_if(condition)
        prior_count = F.sum(_SUMMARY).over(self._pieces) - col(_SUMMARY)
        return self._scan(
            events,
            output_col,
            count,
            count,
            prior_count,
            lambda local, offset: local + nvl(offset, lit(0)),
        )

    @property
    def _pieces(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(TIME_BUCKET)

    def _scan(
        self,
        events: DataFrame,
        output_col: str,
        window_expr: Column,
        summary_expr: Column,
        carry_expr: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine ``window_expr`` within each bucket with ``carry_expr`` over the per-bucket ``summary_expr`` values."""
        if not self.hot:
            return events.withColumn(
                output_col,
                window_expr.over(Window.partitionBy(self.key).orderBy(self.time)),
            )
        if TIME_BUCKET not in events.columns:
            partitioned = events.repartitionByRange(self.key, self.time)
            events = materialize(
                partitioned.withColumn(TIME_BUCKET, spark_partition_id()), "timeline"
            )
        bucket_keys = [self.key, TIME_BUCKET]
        carry_df = (
            events.groupBy(*bucket_keys)
            .agg(summary_expr.alias(_SUMMARY))
            .select(*bucket_keys, carry_expr.alias("_carried"))
        )
        windowed = events.withColumn(
            output_col,
            window_expr.over(Window.partitionBy(*bucket_keys).orderBy(self.time)),
        )
        joined = windowed.join(
            carry_df.where(col("_carried").isNotNull()), bucket_keys, "left"
        )
        return joined.withColumn(
            output_col, combine(col(output_col), col("_carried"))
        ).drop("_carried")


def as_of_join(
    probes: DataFrame,
    records: DataFrame,
    key: str,
    time_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add to each probe row a ``record`` struct with the latest record for its key at or before its ``time_col``.

    ``records`` has at most one row per key and time; null times sort first. Both sides are unioned and sorted, and
    the record is forward-filled, so each probe row matches at most one. Probe rows with a hot key are salted
    across several tasks, and that key's records are replicated to each.
    """
    hot_keys = HotKeys.measure(probes, [key])
    record_structs = records.select(
        key, time_col, struct(*records.drop(key, time_col).columns).alias("record")
    )
    events = union_all(
        [
            hot_keys.scatter(probes, [key], spread_by),
            hot_keys.replicate(record_structs, [key]),
        ]
    )
    is_probe = col("record").isNull()
    running_window = (
        Window.partitionBy(key, SALT)
        .orderBy(time_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_record = (
        last("record", ignorenulls=True).over(running_window).alias("record")
    )
    return (
        events.select(*probes.columns, latest_record, is_probe.alias("_probe"))
        .where("_probe")
        .drop("_probe")
    )
