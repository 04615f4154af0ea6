"""Tests for table and partition overwrites: failed writes, interrupted commits and catalog updates."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from plantilla.sources import catalog, files, storage
from plantilla.sources.partitioned import PartitionedTable
from tests.helpers import list_data_files, collect_sorted


def numbers(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=3).withColumn(
        "k", (col("id") / 25).cast("int")
    )


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    df = numbers(spark, 0, 100)
    table = PartitionedTable(
        spark,
        catalog.create_unique_database(spark),
        "t",
        str(tmp_path / "t"),
        df.schema,
        "k",
    )
    table.overwrite(df)
    return table


def partitions(table: PartitionedTable) -> set[str]:
    return {
        name for (name,) in table.spark.sql(f"SHOW PARTITIONS {table.name}").collect()
    }


def test_failed_overwrite_preserves_existing_table(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    failing_df = numbers(spark, 50, 200).withColumn(
        "id", expr("if(id < 190, id, raise_error('made-up failure'))")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(failing_df)
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.scan())
        == collect_sorted(numbers(spark, 0, 100))
    )
    assert list_data_files(tmp_path) == files_before and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["t"]


def test_overwrite_can_read_from_target_table(spark, table, tmp_path):
    table.overwrite(table.read().where("id >= 60"))
    assert collect_sorted(table.read()) == collect_sorted(
        numbers(spark, 60, 100)
    ) and partitions(table) == {"k=2", "k=3"}
    assert [entry.name for entry in tmp_path.iterdir()] == ["t"]


@pytest.mark.parametrize(
    "moment", ["before the overwrite is noted", "between two partitions"]
)
def test_interrupted_commit_exposes_new_data_and_is_recoverable(
    spark, table, tmp_path, monkeypatch, moment
):
    original_touch = storage.touch

    def fail_on_second_marker(session, path):
        if not path.endswith("_COMPLETE"):
            raise InterruptedError
        original_touch(session, path)

    def move_one_partition_and_fail(*_):
        (staged_partition,) = tmp_path.glob("_t.staging/*/k=2")
        staged_partition.rename(tmp_path / "t" / "k=2")
        raise InterruptedError

    patch_args = (
        ("touch", fail_on_second_marker)
        if moment.startswith("before")
        else ("move_data", move_one_partition_and_fail)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, *patch_args)
        table.overwrite(numbers(spark, 50, 150))
    expected = collect_sorted(numbers(spark, 50, 150))
    assert collect_sorted(table.scan()) == expected
    table.recover()
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(table.path))
        == expected
    )
    assert not list_data_files(tmp_path / "_t.staging")
    table.overwrite(numbers(spark, 0, 10))
    assert table.scan().count() == 10


@pytest.mark.parametrize(
    "write",
    [files.write_parquet, files.write_csv, files.write_json, files.write_json_arrays],
)
def test_failed_export_preserves_existing_output(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path / "out"))
    files_before = list_data_files(tmp_path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(
            spark.range(5).select((1 / (col("id") - 4)).alias("id")),
            str(tmp_path / "out"),
        )
    assert list_data_files(tmp_path) == files_before


def test_replace_partitions_lists_only_affected_partitions(spark, tmp_path):
    def write_partition(value: int) -> None:
        (tmp_path / f"k={value}").mkdir()
        pq.write_table(
            pa.table({"id": [value]}), tmp_path / f"k={value}" / "part-0.parquet"
        )

    for value in range(1_000):
        write_partition(value)
    table = PartitionedTable(
        spark,
        catalog.create_unique_database(spark),
        "t",
        str(tmp_path),
        numbers(spark, 0, 1).schema,
        "k",
    )
    table.register()
    write_partition(5_000)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    table.replace_partitions([7, 1_000], numbers(spark, 25_000, 25_003))
    assert files_discovered.getCount() - count_before < 10
    assert partitions(table) == {f"k={value}" for value in range(1_001) if value != 7}
    assert collect_sorted(
        table.read().where("k IN (7, 8, 1000)").groupBy("k").count()
    ) == [(1_000, 3), (8, 1)]


def test_repair_partitions_handles_escaped_null_and_date_values(spark, tmp_path):
    partition_values = [
        (name, date(2025, 1, 2)) for name in ("I+D/it's 100%", "a=b\\[c]", "año", None)
    ] + [("x", None)]
    df = spark.createDataFrame(
        [(1, *pair) for pair in partition_values], "id int, name string, day date"
    )
    path = str(tmp_path / "año 100%")
    partition_cols = ["name", "day"]
    name = catalog.create_external_table(
        spark,
        catalog.create_unique_database(spark),
        "t",
        df.schema,
        path,
        partition_cols,
    )
    for input_df in (df, df.where("name = 'año'")):
        files.write_partitioned_parquet(input_df, path, partition_cols)
        catalog.repair_partitions(spark, name, partition_values + partition_values)
        assert collect_sorted(spark.table(name)) == collect_sorted(input_df)
        assert spark.sql(f"SHOW PARTITIONS {name}").count() == input_df.count()
