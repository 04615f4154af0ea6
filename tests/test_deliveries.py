"""Tests for delivery validation and archive compaction. All file contents are synthetic, some deliberately malformed."""

import json
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plantilla.plans.archive import compact, compact_change_archive, open_archive
from plantilla.plans.deliveries import (
    crawl_review_documents,
    reconcile_employee_delivery,
)
from plantilla.schemas import REVIEW_COLUMNS
from plantilla.sources import catalog
from plantilla.sources.partitioned import PartitionedTable
from plantilla.sources.tables import Tables
from tests.datasets import change, employee, make_landed_files, write_tables
from tests.helpers import assert_same_rows, list_data_files, collect_sorted

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "number",
    float: "number",
}


def test_delivery_is_reconciled_against_state_as_of_arrival(spark, tmp_path):
    lines = [
        f"{name}@x,Sistemas,Analista,35000.9"
        for name in ("same", "raised", "later", "gone", "new")
    ]
    uploads = make_landed_files(
        "email,departamento,puesto,sueldo\nsame@x,Otro,Otro,1",
        "email,departamento,puesto,sueldo\n" + "\n".join(lines),
    )
    feed = [
        change(1, "cambio", "2025-10-01", "raised@x", sueldo="40000"),
        change(2, "baja", "2025-09-01", "gone@x"),
    ]
    feed.append(change(3, "baja", "2025-10-01T00:00:01", "later@x"))
    employees = [
        employee(seq, f"{name}@x")
        for seq, name in enumerate(("same", "raised", "later", "gone"))
    ]
    result = reconcile_employee_delivery(
        spark,
        write_tables(
            tmp_path, empleados=employees, empleados_cambios=feed, empleados_csv=uploads
        ),
    )
    assert collect_sorted(result.select("email", "status", "known_sueldo")) == [
        ("gone@x", "left", None),
        ("later@x", "same", 35_000),
        ("new@x", "unknown", None),
        ("raised@x", "differs", 40_000),
        ("same@x", "same", 35_000),
    ]


def iter_json_fields(value, path: str):
    yield path, JSON_TYPE_NAMES[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_fields(member, f"{path}.{name}")
    elif isinstance(value, list):
        for member in value:
            yield from iter_json_fields(member, f"{path}[]")


def expected_fields(spark, data_dir: str) -> list[tuple]:
    occurrences_by_field = defaultdict(list)
    for file in Tables(spark, data_dir).table("evaluaciones_json").collect():
        try:
            documents = json.loads(file.contenido, parse_constant=int)
        except ValueError:
            continue
        if isinstance(documents, list) and all(
            isinstance(document, dict) for document in documents
        ):
            for position, document in enumerate(documents):
                for field in (
                    field
                    for name, value in document.items()
                    for field in iter_json_fields(value, name)
                ):
                    occurrences_by_field[field].append((file.archivo_id, position))
    return [
        (
            path,
            json_type,
            len(occurrences),
            len(set(occurrences)),
            len(dict(occurrences)),
            min(occurrences)[0],
            path in REVIEW_COLUMNS and json_type in ("string", "null"),
        )
        for (path, json_type), occurrences in occurrences_by_field.items()
    ]


def test_crawler_finds_fields_at_any_nesting_depth(
    spark, small_dir, awkward_dir, tmp_path
):
    nested_document = {
        "a": {"b": [[1, "1", None, {"c": [True, {}, []]}], 2.5e30]},
        "a.b": "2025-01-01",
        "": {"": 0},
        'ñ"': 10**40,
    }
    files = [
        json.dumps(
            [nested_document, {"email": None, "Email": 7}, {}, nested_document],
            indent=1,
        ),
        "[]",
        "[1]",
        "[{}, null]",
        '{"a": 1}',
        "[{}] x",
        '[{"a": {"b": 1e999, "c": [-1e999]}}]',
        '[{"twice": 1, "twice": "last"}, {"beside": true}]',
    ]
    for data_dir in (
        write_tables(tmp_path, evaluaciones_json=make_landed_files(*files)),
        small_dir,
        awkward_dir,
    ):
        assert_same_rows(
            crawl_review_documents(spark, data_dir).collect(),
            expected_fields(spark, data_dir),
        )


@pytest.fixture
def feed(tmp_path) -> str:
    """Write a change feed with many days in January, one high-volume day in February and one low-volume day in March."""
    days = (
        [f"2025-01-{day:02}" for day in range(1, 32)]
        + ["2025-02-10"] * 25
        + ["2025-03-31T23:59:59.999999"] * 2
    )
    rows = [
        change(seq, "alta", day, nombre="", puesto=None) for seq, day in enumerate(days)
    ]
    return write_tables(tmp_path / "data", empleados_cambios=[*rows, rows[0]])


def test_compaction_rewrites_only_months_that_need_it_and_preserves_rows(
    spark, as_on_a_cluster, feed, tmp_path
):
    changes = Tables(spark, feed).changes
    path = str(tmp_path / "archive")
    archive = open_archive(
        changes, path, catalog.create_unique_database(spark), rows_per_file=10
    )
    daily_files = list_data_files(path)
    assert len(daily_files) == 33
    assert compact(archive) == [date(2025, 1, 1), date(2025, 2, 1)]
    compacted_files = list_data_files(path)
    assert [name for name in compacted_files if name in daily_files] == [
        name for name in daily_files if "2025-03" in name
    ]
    assert compact(archive) == [] and list_data_files(path) == compacted_files

    row_counts = {
        name: pq.read_metadata(Path(path, name)).num_rows
        for name in compacted_files
        if not name.startswith("_")
    }
    n_files = Counter(name.split("/")[0][-10:] for name in row_counts)
    assert (
        max(row_counts.values()) <= 10
        and 4 <= n_files["2025-01-01"] <= 8
        and 3 <= n_files["2025-02-01"] <= 6
    )
    result = compact_change_archive(spark, feed, path, rows_per_file=10)
    assert_same_rows(result.select(*changes.columns).collect(), changes.collect())
    assert {
        str(month): n for month, n in result.select("month_start", "n_files").collect()
    } == n_files


def test_interrupted_compaction_recovers_on_next_run(
    spark, feed, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    changes = Tables(spark, feed).changes
    path = tmp_path / "archive"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_writer", raise_interrupted)
        compact_change_archive(spark, feed, str(path))
    # Simulate the worst-case interruption: a partition is deleted before its replacement is written.
    for file in path.glob("month_start=2025-01-01/part-*"):
        file.unlink()
    result = compact_change_archive(spark, feed, str(path))
    assert_same_rows(result.select(*changes.columns).collect(), changes.collect())
    assert collect_sorted(result.select("n_files").distinct()) == [(1,)]
