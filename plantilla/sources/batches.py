"""Parquet tables written incrementally in numbered batches.

Each batch is a directory that becomes visible only once it is marked complete. An interrupted write therefore leaves
the table unchanged, and rewriting a batch is idempotent. Each table supports a single writer at a time.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, desc, lit, pmod
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from plantilla.operators.clean import dedup_by_key
from plantilla.operators.columns import no_rows
from plantilla.operators.joins import join_null_safe
from plantilla.sources import storage

BUCKETS_SETTING = "spark.plantilla.table.buckets"
DELETED = "_deleted"
_BATCH = "_batch"
_PART = "part"
_MIN_BUCKETS, _ROWS_PER_BUCKET = 16, 1_000_000
_MAX_PROBED_KEYS = 1_000


class BatchLog:
    """An append-only table. Batches can be partitioned by an integer so readers scan only the partitions they need."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: set[int] = set()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the completed batches in ascending order."""
        ids = (
            int(name.removeprefix("batch_"))
            for name in storage.list_complete_subfolders(self.spark, self.path)
        )
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def parts(self, before: int | None = None) -> list[tuple[int, int]]:
        """Return the (batch ID, partition ID) pairs of the completed batches in ascending order."""
        completed = set(self.batches(before))
        folders = storage.glob_subfolders(self.spark, f"{self.path}/*/{_PART}=*")
        pairs = (
            (int(batch.removeprefix("batch_")), int(part.removeprefix(f"{_PART}=")))
            for batch, part in folders
        )
        return sorted(pair for pair in pairs if pair[0] in completed)

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        part: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the given batch and read it back.

        If the integer expression ``part`` is given, partition by it and sort each partition by ``sort_by``.
        """
        df = df.select(*[col(field.name).cast(field.dataType) for field in self.schema])
        writer = df.write
        if part is not None:
            partitioned_df = (
                df.withColumn(_PART, part)
                .hint("rebalance", _PART)
                .sortWithinPartitions(_PART, *sort_by)
            )
            writer = partitioned_df.write.partitionBy(_PART)
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            self._folder(batch_id)
        )
        self._written.add(batch_id)
        storage.mark_complete(self.spark, self._folder(batch_id))
        return self.read_batches([batch_id])

    def prune(self, obsolete_ids: Collection[int]) -> None:
        """Delete the given batches if this instance wrote them. Batches from earlier runs are left to retention."""
        for batch_id in self._written.intersection(obsolete_ids):
            filesystem, batch_path = storage.resolve_hadoop_path(
                self.spark, self._folder(batch_id)
            )
            filesystem.delete(batch_path, True)
            self._written.remove(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan([self._folder(batch_id) for batch_id in batch_ids])

    def read_parts(self, partitions: Sequence[tuple[int, int]]) -> DataFrame:
        return self._scan(
            [
                f"{self._folder(batch_id)}/{_PART}={part_id}"
                for batch_id, part_id in partitions
            ]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return no_rows(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_{batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, where a batch's cost depends only on the hash buckets it touches.

    Upserts are appended to a log and compacted every ``compact_every`` batches into a new snapshot of the affected
    buckets; other buckets stay in older snapshots. Buckets are sorted by key, so point lookups read only the relevant
    Parquet pages. The table has one bucket per million initial rows, with a minimum of 16, unless overridden by
    ``spark.plantilla.table.buckets``. Consume a result before two more batches are written, since the second may
    delete its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self._spark = spark
        self._layout = f"{path}/_layout.json"
        self._keys = list(keys)
        self._schema = schema
        self._compact_every = compact_every
        log_schema = StructType(
            [
                *schema,
                StructField(DELETED, BooleanType()),
                StructField(_BATCH, LongType()),
            ]
        )
        self._snapshots = BatchLog(spark, f"{path}/snapshots", log_schema)
        self._upserts = BatchLog(spark, f"{path}/upserts", log_schema)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, which precedes batch 0, unless a snapshot already exists."""
        if not self._snapshots.batches():
            initial_df = df.withColumns({DELETED: lit(False), _BATCH: lit(-1)})
            self._snapshots.write(initial_df, -1, self._bucket(df), self._keys)

    def next_batch(self) -> int:
        return max([-1, *self._upserts.batches(), *self._snapshots.batches()]) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. A row with ``_deleted`` set to true deletes its key."""
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        self._upserts.write(
            df.withColumns({DELETED: is_deleted, _BATCH: lit(batch_id)}), batch_id
        )
        if (batch_id + 1) % self._compact_every == 0:
            upserts_df = self._logged(self._snapshots.batches(batch_id), batch_id + 1)
            # Keep tombstones until the bucket's next snapshot; otherwise an emptied bucket would have no directory.
            merged_df = self._merge(
                self._snapshot(batch_id, self._buckets_of(upserts_df)), upserts_df
            )
            self._snapshots.write(merged_df, batch_id, self._bucket(), self._keys)
        elif batch_id % self._compact_every == 0 and (
            snapshot_ids := self._snapshots.batches(batch_id)
        ):
            self._upserts.prune(self._upserts.batches(snapshot_ids[-1] + 1))
            self._snapshots.prune(
                set(snapshot_ids[:-1]) - set(self._newest(batch_id).values())
            )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the given batch.

        If ``near`` is given, the scan is pruned and is only guaranteed to cover the keys in that DataFrame.
        """
        upserts_df = self._logged(self._snapshots.batches(before), before)
        buckets = None
        predicate = lit(True)
        if near is not None:
            lookup_keys = (
                near.select(self._keys[0], self._bucket())
                .distinct()
                .take(_MAX_PROBED_KEYS + 1)
            )
            if len(lookup_keys) > _MAX_PROBED_KEYS:
                buckets = self._buckets_of(near)
                predicate = self._bucket().isin(buckets)
            else:
                key_col = col(self._keys[0])
                buckets = {bucket for _, bucket in lookup_keys}
                predicate = (
                    key_col.isin(
                        [value for value, _ in lookup_keys if value is not None]
                    )
                    | key_col.isNull()
                )
        merged_df = self._merge(
            self._snapshot(before, buckets).where(predicate),
            upserts_df.where(predicate),
        )
        return merged_df.where(~col(DELETED)).select(*self._schema.names)

    def _bucket(self, initial_df: DataFrame | None = None) -> Column:
        if not (layout := storage.read_metadata(self._spark, self._layout)):
            num_buckets = int(self._spark.conf.get(BUCKETS_SETTING, "0"))
            if not num_buckets and initial_df is not None:
                num_buckets = max(
                    _MIN_BUCKETS, math.ceil(initial_df.count() / _ROWS_PER_BUCKET)
                )
            layout = {"buckets": num_buckets or _MIN_BUCKETS}
            storage.write_metadata(self._spark, self._layout, layout)
        key_cols = [col(key).cast(self._schema[key].dataType) for key in self._keys]
        return pmod(F.hash(*key_cols), lit(layout["buckets"]))

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def _newest(self, before: int | None) -> dict[int, int]:
        """Map each bucket to the batch ID of its latest snapshot."""
        return {bucket: batch_id for batch_id, bucket in self._snapshots.parts(before)}

    def _snapshot(
        self, before: int | None, buckets: Collection[int] | None
    ) -> DataFrame:
        latest = self._newest(before)
        selected = latest.keys() if buckets is None else latest.keys() & buckets
        return self._snapshots.read_parts(
            [(latest[bucket], bucket) for bucket in selected]
        ).where(~col(DELETED))

    def _logged(self, snapshot_ids: list[int], before: int | None) -> DataFrame:
        last_compacted = max(snapshot_ids, default=-1)
        return self._upserts.read_batches(
            [batch for batch in self._upserts.batches(before) if batch > last_compacted]
        )

    def _merge(self, snapshot_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            snapshot_df, upserts_df.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(
            dedup_by_key(upserts_df, self._keys, [desc(_BATCH)])
        )


class RunningTotals:
    """Running sums by group, for small, report-sized tables. Each batch stores the full cumulative totals."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._measures = [name for name in schema.names if name not in keys]
        self._log = BatchLog(spark, path, schema)

    def is_started(self) -> bool:
        return bool(self._log.batches())

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add increments, which may be negative, to the totals before ``batch_id``. All-zero groups are dropped."""
        combined_df = self.read(batch_id).unionByName(
            increments_df.select(*self._keys, *self._measures)
        )
        totals_df = combined_df.groupBy(*self._keys).agg(
            *[F.sum(name).alias(name) for name in self._measures]
        )
        self._log.write(
            totals_df.where(array_max(array(*map(F.abs, self._measures))) > 0), batch_id
        )
        self._log.prune(self._log.batches(batch_id)[:-1])

    def read(self, before: int | None = None) -> DataFrame:
        return self._log.read_batches(self._log.batches(before)[-1:])
