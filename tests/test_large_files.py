"""Tests for parallel reads of single CSV and JSON files, against Python's csv and json modules. All data is synthetic."""

import csv
import gzip
import io
import json
import random
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from plantilla.cli import main
from plantilla.plans.bulk import STAGED_COLUMNS, stage_exports
from plantilla.schemas import EMPLOYEE_COLUMNS, REVIEW_COLUMNS, text_schema
from plantilla.sources import catalog, files
from plantilla.sources.large_json import MalformedJsonArrayError, split_json_array
from plantilla.sources.splitting import Syntax, split_records
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    collect_sorted,
    settings,
    tasks_by_stage,
)

TEXT_FRAGMENTS = [*'a ,;"\n\r\\{}[]#\uffff', '""', "\r\n", '\\"', "},{", "ñ😀"]
SMALL_BLOCK_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


def make_edge_case_records(n: int, n_columns: int) -> list[list[str | None]]:
    """Generate edge-case records, including a value that spans many blocks and whose lines look like records."""
    rng = random.Random(n)
    records = [
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))
            for _ in range(n_columns)
        ]
        for _ in range(n)
    ]
    return [
        *records,
        ['x,"y"},\n{"z": 1' * 400] * n_columns,
        [None] * n_columns,
        records[0],
        records[0],
    ]


def to_csv_bytes(header: list[str], records: list[list], **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue().encode()


@pytest.fixture
def exports(tmp_path):
    """Write the CSV and JSON exports, and return the input and output paths with the expected staged rows."""
    employees = [
        dict(zip(EMPLOYEE_COLUMNS, record)) for record in make_edge_case_records(150, 6)
    ]
    reviews = [
        dict(zip(REVIEW_COLUMNS, record)) | {"más": {"a": [{}, "}"]}}
        for record in make_edge_case_records(100, 4)
    ] + [{}]
    header = ["antigüedad", *EMPLOYEE_COLUMNS[:-1]]
    records = [
        [row["antiguedad"], *(row[name] for name in header[1:])] for row in employees
    ]
    (tmp_path / "e.csv").write_bytes(
        "\N{BYTE ORDER MARK}".encode() + to_csv_bytes(header, records)
    )
    (tmp_path / "r.json").write_text(
        json.dumps(reviews, indent=2, ensure_ascii=False), "utf-8"
    )
    employees = [
        {name: value or None for name, value in row.items()} for row in employees
    ]
    expected = [
        (source, row_number, *map(row.get, STAGED_COLUMNS[2:]))
        for source, rows in (("empleados", employees), ("evaluaciones", reviews))
        for row_number, row in enumerate(rows, 1)
    ]
    return [str(tmp_path / name) for name in ("e.csv", "r.json", "out")], expected


def test_staged_records_do_not_depend_on_the_number_of_readers(
    spark, as_on_a_cluster, exports
):
    (employees_path, reviews_path, output_path), expected = exports
    assert_same_rows(
        stage_exports(
            spark, employees_path, reviews_path, output_path, readers=1
        ).collect(),
        expected,
    )
    main(
        [
            "stage",
            "--employees",
            employees_path,
            "--reviews",
            reviews_path,
            "--output",
            output_path,
            "--readers",
            "37",
        ]
    )
    assert_same_rows(spark.read.parquet(output_path).collect(), expected)


def test_malformed_export_leaves_existing_output_unchanged(spark, exports, tmp_path):
    paths, _ = exports
    files.write_parquet(spark.range(3), paths[2])
    files_before = list_data_files(paths[2])
    valid_json = (tmp_path / "r.json").read_bytes()
    (tmp_path / "r.json").write_bytes(valid_json[: len(valid_json) // 2])
    with pytest.raises(MalformedJsonArrayError):
        stage_exports(spark, *paths)
    (tmp_path / "r.json").write_bytes(valid_json)
    (tmp_path / "e.csv").write_bytes(
        to_csv_bytes(list(EMPLOYEE_COLUMNS), [list("abcdef"), list("abc")])
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Record 2 of .* wrong number"
    ):
        stage_exports(spark, *paths)
    assert list_data_files(paths[2]) == files_before


def test_multiline_csv_catalog_table_is_read_in_parallel(
    spark, as_on_a_cluster, tmp_path
):
    records = [[i, *record] for i, record in enumerate(make_edge_case_records(400, 2))]
    (tmp_path / "large.csv").write_bytes(
        to_csv_bytes(["n", "a.b", "ü"], records, delimiter=";")
    )
    (tmp_path / "small.csv").write_bytes(
        to_csv_bytes(["n", "a.b", "ü"], [[-1, "x\ny", "z"]], delimiter=";")
    )
    database = catalog.create_unique_database(spark)
    catalog.register_csv(spark, str(tmp_path), database, "t", multiLine="true", sep=";")
    with settings(spark, SMALL_BLOCK_CONF):
        table = catalog.scan_catalog_table(spark, database, "t")
    assert table.dtypes == [("n", "int"), ("a.b", "string"), ("ü", "string")]
    assert_same_rows(
        table.collect(),
        [(n, a or None, b or None) for n, a, b in [*records, (-1, "x\ny", "z")]],
    )
    assert (
        max(count for _, count in table.groupBy(spark_partition_id()).count().collect())
        < len(records) / 2
    )


def make_type_inference_records(n: int, note: str) -> list[list[str]]:
    """Generate records where the last one alone determines the inferred type of most columns."""
    base_records = [
        [i, i, i, i, i, "2025-01-02", "2025-01-02", "true", note, ""] for i in range(n)
    ]
    return [
        *base_records,
        [7, 2**40, "1.5", 2**70, "n/d", "", "2025-01-02 03:04:05", "FALSE", note, ""],
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
@pytest.mark.parametrize("note", ['año, "Ã©" ÿ', 'año,\r\n"Ã©"\n1,2 ÿ'])
def test_large_file_types_and_values_match_single_task_read(
    spark, tmp_path, encoding, note
):
    header = [
        "int",
        "long",
        "double",
        "decimal",
        "word",
        "day",
        "time",
        "flag",
        "reseña.txt",
        "empty",
    ]
    (tmp_path / "large.csv").write_bytes(
        to_csv_bytes(header, make_type_inference_records(300, note))
        .decode()
        .encode(encoding)
    )
    (tmp_path / "small.csv").write_bytes(
        to_csv_bytes(header, make_type_inference_records(1, note)[:1])
        .decode()
        .encode(encoding)
    )
    database = catalog.create_unique_database(spark)
    options = {"multiLine": "true", "encoding": encoding}
    single_task_df = spark.read.options(**files.CSV_DIALECT | options).csv(
        str(tmp_path), inferSchema=True
    )
    with settings(spark, SMALL_BLOCK_CONF):
        with tasks_by_stage(spark) as task_counts:
            catalog.register_csv(spark, str(tmp_path), database, "split", **options)
        table = catalog.scan_catalog_table(spark, database, "split")
        assert table.dtypes == single_task_df.dtypes
        assert collect_sorted(table.drop("reseña.txt")) == collect_sorted(
            single_task_df.drop("reseña.txt")
        )
    assert task_counts[-1] > 5
    assert len({dtype for _, dtype in table.dtypes}) == 8 and {
        row[8] for row in table.collect()
    } == {note}


def test_small_file_also_preserves_embedded_line_breaks(spark, tmp_path):
    records = [("1", "a\r\nb"), ("2", "a\nb\r\nc"), ("3", "a\rb")]
    (tmp_path / "small.csv").write_bytes(to_csv_bytes(["n", "text"], records))
    database = catalog.create_unique_database(spark)
    table_name = catalog.register_csv(
        spark, str(tmp_path), database, "t", multiLine="true", inferSchema="false"
    )
    assert collect_sorted(catalog.scan_catalog_table(spark, database, "t")) == records
    assert (
        collect_sorted(
            catalog.scan_as_written(
                spark, catalog.get_catalog_entry(spark, table_name)
            ).select("n", "text")
        )
        == records
    )


def test_large_file_parses_thousands_separators_in_declared_decimals(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(to_csv_bytes(["pay"], [["31,250.50"]] * 300))
    database = catalog.create_unique_database(spark)
    options = {**files.CSV_DIALECT, "multiLine": "true", "path": str(tmp_path)}
    table_name = catalog.register_source(
        spark,
        database,
        "t",
        "csv",
        options,
        schema=StructType.fromDDL("pay decimal(9, 2)"),
    )
    with settings(spark, SMALL_BLOCK_CONF):
        table = catalog.scan_catalog_table(spark, database, "t")
    assert (
        collect_sorted(table)
        == collect_sorted(spark.table(table_name))
        == [(Decimal("31250.50"),)] * 300
    )


def test_schema_inference_accounts_for_embedded_line_breaks(spark, tmp_path):
    records = [["2025-01-02\n03:04:05", "1\n", "\n"]] * 200
    (tmp_path / "large.csv").write_bytes(
        to_csv_bytes(["not\na time", "padded", "blank"], records, lineterminator="\n")
    )
    database = catalog.create_unique_database(spark)
    single_task_df = spark.read.options(**files.CSV_DIALECT).csv(
        str(tmp_path), inferSchema=True, multiLine=True
    )
    with settings(spark, SMALL_BLOCK_CONF):
        table_name = catalog.register_csv(
            spark, str(tmp_path), database, "split", multiLine="true"
        )
    assert spark.table(table_name).dtypes == single_task_df.dtypes


def test_large_single_line_and_small_json_arrays_are_read_together(
    spark, as_on_a_cluster, tmp_path
):
    objects = [
        {"a": a, "nested": {"a": [{"b": b}]}, "b": b}
        for a, b in make_edge_case_records(300, 2)
    ]
    (tmp_path / "large.json").write_text(
        json.dumps(objects, separators=(",", ":")), "utf-8-sig"
    )
    (tmp_path / "hollow.json").write_text("[" + " " * 3_000 + "]\n")
    (tmp_path / "small.json").write_text('[{"a": "small"}]')
    with settings(spark, SMALL_BLOCK_CONF):
        df = files.scan_json_array(spark, str(tmp_path), text_schema(("a", "b")))
    assert_same_rows(
        df.collect(), [("small", None), *((item["a"], item["b"]) for item in objects)]
    )
    assert (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        < len(objects) / 2
    )


def test_reads_large_compressed_json_array(spark, tmp_path):
    objects = [{"a": a} for (a,) in make_edge_case_records(900, 1)]
    (tmp_path / "large.json.gz").write_bytes(
        gzip.compress(json.dumps(objects).encode())
    )
    with settings(spark, SMALL_BLOCK_CONF):
        df = files.scan_json_array(spark, str(tmp_path), text_schema(("a",)))
    assert_same_rows(df.collect(), [(item["a"],) for item in objects])


@pytest.mark.parametrize(
    "text",
    ["", '[{"a": "1"}', '[{"a": "1"}, {"a": "}]', '[{"a": "1"}]}', '[{"a": "1"}] x'],
)
def test_improperly_terminated_json_array_is_rejected_eagerly(spark, tmp_path, text):
    (tmp_path / "cut.json").write_text(text)
    with pytest.raises(MalformedJsonArrayError):
        split_json_array(
            spark, str(tmp_path / "cut.json"), text_schema(("a",)), readers=3
        )


@pytest.mark.parametrize(
    "text", ['[{"a": "1"}] [{"a": "2"}]', '[{"a": "1"}, {"a" "2"}]']
)
def test_syntax_error_inside_json_array_fails_the_read(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        collect_sorted(
            split_json_array(
                spark, str(tmp_path / "bad.json"), text_schema(("a",)), readers=2
            )
        )


def test_block_size_is_capped_regardless_of_spark_split_size(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(("x" * 1023 + "\n") * 40_000)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        records = split_records(
            spark, str(tmp_path / "lines.txt"), Syntax("\n", lambda _: lit(False))
        )
    row_counts = [count for _, count in records.groupBy("block").count().collect()]
    assert sum(row_counts) == 40_000 and max(row_counts) <= 32 * 1024 + 1
