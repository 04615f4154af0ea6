"""An external Parquet table partitioned by a single column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from plantilla.operators.columns import no_rows
from plantilla.operators.joins import join_null_safe
from plantilla.operators.skew import lookup_join
from plantilla.sources import catalog, storage
from plantilla.sources.commits import finish_commit
from plantilla.sources.files import (
    scan_partitioned_parquet,
    write_parquet,
    write_partitioned_parquet,
)

PartitionValue = str | int | date | None

# Maximum number of partition values to list in an IN filter.
MAX_NAMED_PARTITIONS = 1_000


@dataclass(frozen=True)
class PartitionedTable:
    """Keeps the partitions at ``path`` in sync with the catalog entry ``database.table``. Single writer only.

    If ``rows_per_file`` is set, it caps the rows per file in replaced partitions, using at most twice the minimum
    number of files.
    """

    spark: SparkSession
    database: str
    table: str
    path: str
    schema: StructType
    by: str
    properties: Mapping[str, str] = field(default_factory=dict)
    rows_per_file: int | None = None

    @classmethod
    def restore(
        cls, spark: SparkSession, registry: str, database: str, table: str
    ) -> "PartitionedTable":
        """Re-register a table and its partitions from a saved definition, without modifying any data files."""
        if not (
            entry := storage.read_metadata(
                spark, _registry_entry_path(registry, database, table)
            )
        ):
            raise LookupError(f"{registry} has no record of {database}.{table}")
        schema = StructType.fromJson(entry["schema"])
        restored = cls(
            spark,
            database,
            table,
            entry["path"],
            schema,
            entry["by"],
            entry["properties"],
        )
        restored.register()
        return restored

    def record(self, registry: str) -> None:
        """Save the table definition to the ``registry`` directory, for catalogs that do not persist across sessions."""
        entry = {
            "path": storage.qualify_path(self.spark, self.path),
            "by": self.by,
            "properties": dict(self.properties),
        }
        entry["schema"] = self.schema.jsonValue()
        storage.write_metadata(
            self.spark, _registry_entry_path(registry, self.database, self.table), entry
        )

    @property
    def name(self) -> str:
        return catalog.qualified_name(self.database, self.table)

    def register(self) -> None:
        """Register ``path`` as an external table and discover its partitions. Idempotent."""
        finish_commit(self.spark, self.path)
        catalog.create_or_replace_external_table(
            self.spark,
            self.database,
            self.table,
            self.schema,
            self.path,
            [self.by],
            self.properties,
        )
        catalog.repair_partitions(self.spark, self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog, with columns in ``schema`` order."""
        return self.spark.table(self.name).select(*self.schema.names)

    def scan(self) -> DataFrame:
        """Read the Parquet files directly, bypassing the catalog."""
        return scan_partitioned_parquet(self.spark, self.path, self.schema)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table, removing stale partitions from both storage and the catalog."""
        write_partitioned_parquet(rows.select(*self.schema.names), self.path, [self.by])
        self.register()

    def within(self, partitions: Sequence[PartitionValue]) -> Column:
        """Build a predicate matching ``partitions`` that Spark can use for partition pruning."""
        predicate = col(self.by).isin(
            [value for value in partitions if value is not None]
        )
        return predicate | col(self.by).isNull() if None in partitions else predicate

    def restrict(self, rows: DataFrame, partitions: DataFrame) -> DataFrame:
        """Filter ``rows`` to ``partitions``, a single-column DataFrame of distinct partition values.

        Small sets use a partition-pruning filter. Larger sets use a semi join and are never collected in full.
        """
        values = [value for (value,) in partitions.take(MAX_NAMED_PARTITIONS + 1)]
        if len(values) <= MAX_NAMED_PARTITIONS:
            return rows.where(self.within(values))
        keys_df = partitions.toDF(self.by)
        return lookup_join(
            rows, keys_df, [self.by], self.schema.names, "left_semi", nulls_match=True
        )

    def replace_partitions(
        self, partitions: Sequence[PartitionValue] | DataFrame, rows: DataFrame
    ) -> None:
        """Overwrite ``partitions`` (a list or single-column DataFrame) with ``rows``, dropping any left empty.

        Other partition directories are not listed, and only the affected partitions are updated in the catalog.
        ``rows`` may be derived from this table. The directory swap is not atomic, so the new data is staged
        first; if the swap is interrupted, :meth:`recover` completes it.
        """
        if not isinstance(partitions, DataFrame):
            values = explode(
                lit(list(partitions)).cast(ArrayType(self.schema[self.by].dataType))
            )
            partitions = self.spark.range(1, numPartitions=1).select(values)
        write_parquet(partitions.toDF(self.by), f"{self._pending}/partitions")
        write_parquet(
            rows.select(*self.schema.names).hint("rebalance", self.by),
            f"{self._pending}/rows",
        )
        storage.mark_complete(self.spark, self._pending)
        self.recover()

    def recover(self) -> None:
        """Complete any interrupted table or partition overwrite. Call this before the next write."""
        if finish_commit(self.spark, self.path) or not self.spark.catalog.tableExists(
            self.name
        ):
            self.register()
        if not storage.is_complete(self.spark, self._pending):
            return
        rows = self.spark.read.schema(self.schema).parquet(f"{self._pending}/rows")
        partitions = self.spark.read.schema(rows.select(self.by).schema).parquet(
            f"{self._pending}/partitions"
        )
        writer = self._writer(rows).partitionBy(self.by)
        written_partitions = rows.select(self.by).distinct()
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        for (value,) in join_null_safe(
            partitions, written_partitions, [self.by], "left_anti"
        ).toLocalIterator():
            self._empty_partition(value)
        catalog.repair_partitions(
            self.spark,
            self.name,
            partitions.union(written_partitions).distinct().toLocalIterator(),
        )
        no_rows(self.spark, self.schema).write.mode("overwrite").parquet(self._pending)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/swap"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer that salts partitions into one task per two full files, if ``rows_per_file`` is set.

        Only a task's last file can be undersized.
        """
        if not self.rows_per_file:
            return rows.write
        task_counts_df = rows.groupBy(self.by).agg(
            ceil(count("*") / (2 * self.rows_per_file)).alias("_tasks")
        )
        salt = pmod(xxhash64(*self.schema.names), "_tasks")
        repartitioned_df = lookup_join(
            rows, task_counts_df, [self.by], self.schema.names, nulls_match=True
        ).repartition(self.by, salt)
        return repartitioned_df.select(*self.schema.names).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )

    def _empty_partition(self, value: PartitionValue) -> None:
        """Remove a partition's directory by overwriting it with an empty DataFrame."""
        partition_spec = f"PARTITION ({catalog.quote(self.by)} = :value)"
        sql_args = {"value": value}
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec}", sql_args
        )
        empty_df = no_rows(self.spark, self.schema).drop(self.by)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} SELECT * FROM {{rows}}",
            sql_args,
            rows=empty_df,
        )


def _registry_entry_path(registry: str, database: str, table: str) -> str:
    return f"{registry}/{quote(database.lower(), safe='')}/{quote(table.lower(), safe='')}.json"
