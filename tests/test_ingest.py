"""Tests for file I/O, relational tables and document collections. All file contents are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from plantilla.schemas import text_schema
from plantilla.sources import catalog, files, jdbc
from tests.helpers import assert_same_rows, list_data_files, collect_sorted, settings

HEADER = "email,proyecto,horas_trabajadas,rol\n"
EDGE_CASE_TEXTS = [" padded ", 'a "b", c', "back\\", '\\"', "#1", "ñ😀", "\t"]
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "text", "\0"]


def read_quarantine_reasons(spark, base_dir) -> list[tuple]:
    return collect_sorted(
        spark.read.parquet(f"{base_dir}/quarantine").select(
            "archivo_id", "position", "reason"
        )
    )


def test_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    records = [(text, text) for text in EDGE_CASE_TEXTS] + [(None, None)]
    df = spark.createDataFrame(records, "text string, `antigüedad` string")
    files.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        files.scan_csv(
            spark, str(tmp_path / "csv"), df.schema, line_breaks=True
        ).collect(),
        records,
    )
    parsed_records = []
    for file in (tmp_path / "csv").glob("part-*"):
        with file.open(encoding="utf-8", newline="") as handle:
            header, *lines = csv.reader(handle, strict=True)
        assert header == df.columns
        parsed_records += [[value or None for value in line] for line in lines]
    assert_same_rows(parsed_records, records)


def test_append_preserves_existing_files_and_overwrite_replaces_them(spark, tmp_path):
    df, path = spark.range(5), str(tmp_path / "csv")
    files.write_csv(df, path)
    files_before = list_data_files(path)
    files.write_csv(df, path, "append")
    assert (
        files_before.items() < list_data_files(path).items()
        and files.scan_csv(spark, path, df.schema).count() == 10
    )
    files.write_csv(df, path)
    assert files.scan_csv(spark, path, df.schema).count() == 5


def test_json_keeps_accents_unescaped(spark, tmp_path):
    files.write_json(
        spark.createDataFrame([("Ñandú 😀",)], "text string"), str(tmp_path / "json")
    )
    assert "Ñandú 😀" in "".join(
        file.read_text("utf-8") for file in (tmp_path / "json").glob("part-*")
    )


def test_scan_json_array_reads_complete_file_and_fails_on_truncated_file(
    spark, tmp_path
):
    text = json.dumps([{"email": "a", "other": 1}, {}], indent=2)
    (tmp_path / "whole.json").write_text(text)
    (tmp_path / "cut.json").write_text(text[:20])
    schema = text_schema(("email",))
    assert collect_sorted(
        files.scan_json_array(spark, str(tmp_path / "whole.json"), schema)
    ) == [("a",), (None,)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.scan_json_array(spark, str(tmp_path / "cut.json"), schema).collect()


def test_json_arrays_are_indented_bounded_and_readable_by_other_tools(
    spark, as_on_a_cluster, tmp_path
):
    df = spark.createDataFrame(
        [(text,) for text in EDGE_CASE_TEXTS], "text string"
    ).coalesce(1)
    path = tmp_path / "arrays"
    for input_df, n_files in ((df, 4), (df.limit(0), 1)):
        files.write_json_arrays(input_df, str(path), objects_per_file=4)
        texts = [file.read_text("utf-8") for file in sorted(path.glob("part-*"))]
        assert len(texts) == n_files and all(text.startswith("[\n") for text in texts)
        assert [item["text"] for text in texts for item in json.loads(text)] == [
            row.text for row in input_df.collect()
        ]
        assert input_df.isEmpty() or "ñ😀" in "".join(texts)


def test_default_database_url_is_read_from_session_config(spark):
    with settings(spark, {jdbc.URL_CONF_KEY: "jdbc:mariadb://db.example/rrhh"}):
        assert jdbc.get_default_database(spark).url == "jdbc:mariadb://db.example/rrhh"
