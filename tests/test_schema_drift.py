"""Tests for registering Parquet folders whose files have different schemas."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantilla.cli import main
from plantilla.plans.drift import crawl_drift
from plantilla.sources import catalog
from plantilla.sources.footers import SchemaConflictError
from tests.helpers import assert_same_rows, list_data_files, collect_sorted


def write_partition_file(folder, partition: str, **columns: pa.Array | list) -> None:
    (folder / partition).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        folder / partition / f"part-{len(list_data_files(folder))}.parquet",
    )


def test_registers_column_present_in_only_one_partition(spark, tmp_path):
    for value in range(6):
        write_partition_file(
            tmp_path, f"k=00{value}", a=["x"], **({"rare": [1.5]} if value == 4 else {})
        )
    table = spark.table(
        catalog.register_parquet(
            spark, str(tmp_path), catalog.create_unique_database(spark), "t"
        )
    )
    assert collect_sorted(table.dropna()) == [("x", 1.5, "004")] and table.count() == 6


def test_merges_nested_fields_and_logs_type_widening(spark, tmp_path, caplog):
    write_partition_file(
        tmp_path,
        "k=a",
        n=pa.array([1], pa.int32()),
        d=[Decimal("123.4")],
        s=[[{"x": 1}]],
    )
    write_partition_file(
        tmp_path, "k=b", N=[2**40], d=[Decimal("0.125")], s=[[{"y": "z"}]]
    )
    table = spark.table(
        catalog.register_parquet(
            spark, str(tmp_path), catalog.create_unique_database(spark), "t"
        )
    )
    assert [dtype for _, dtype in table.dtypes[:3]] == [
        "bigint",
        "decimal(6,3)",
        "array<struct<x:bigint,y:string>>",
    ]
    assert collect_sorted(table) == [
        (1, Decimal("123.4"), [(1, None)], "a"),
        (2**40, Decimal("0.125"), [(None, "z")], "b"),
    ]
    assert "n is int in" in caplog.text and "read as bigint" in caplog.text


def test_incompatible_types_raise_and_preserve_existing_table(spark, tmp_path):
    write_partition_file(tmp_path, "k=a", sueldo=[1], fine=[1])
    database = catalog.create_unique_database(spark)
    table_name = catalog.register_parquet(spark, str(tmp_path), database, "t")
    write_partition_file(tmp_path, "k=b", sueldo=["mil"], fine=[2])
    with pytest.raises(
        SchemaConflictError,
        match=r"^sueldo is bigint in \S+k=a\S+ and string in \S+k=b\S+$",
    ):
        catalog.register_parquet(spark, str(tmp_path), database, "t")
    assert collect_sorted(spark.table(table_name)) == [(1, 1, "a")]


@pytest.mark.parametrize("only_spark_opens_it", [False, True])
def test_drift_report_has_one_row_per_partition_and_column(
    spark, tmp_path, only_spark_opens_it
):
    folder = tmp_path / "drifted"
    write_partition_file(folder, "k=I+D%2Fñ {x}", n=pa.array([1, None], pa.int32()))
    write_partition_file(folder, "k=I+D%2Fñ {x}", n=[3])
    write_partition_file(
        folder,
        "k=__HIVE_DEFAULT_PARTITION__",
        **{"n": [4], "a.b": pa.array([None], pa.string())},
    )
    files_before = list_data_files(folder)
    path = str(folder)
    if only_spark_opens_it:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.drift.link./in", tmp_path.as_uri()
        )
        path = "viewfs://drift/in/drifted"
    expected = [
        ("I+D/ñ {x}", "n", "bigint|int", "bigint", 2),
        ("I+D/ñ {x}", "a.b", None, "string", 0),
        (None, "n", "bigint", "bigint", 1),
        (None, "a.b", "string", "string", 0),
    ]
    assert_same_rows(
        crawl_drift(spark, path, catalog.create_unique_database(spark), "t").collect(),
        expected,
    )
    assert list_data_files(folder) == files_before


def test_crawl_command_handles_unpartitioned_folder(spark, tmp_path):
    write_partition_file(tmp_path, "flat", a=[1, 2])
    write_partition_file(tmp_path, "flat", b=["x"])
    main(["crawl", str(tmp_path / "flat"), "--save", str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted(report) == [
        ("a", "bigint", "bigint", 2),
        ("b", "string", "string", 1),
    ]
