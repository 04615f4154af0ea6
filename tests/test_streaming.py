"""Tests for stream restarts and recovery. Stream/batch equivalence is covered by the specification tests."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from plantilla.cli import find_jobs
from plantilla.plans.changes import EmployeeTable
from plantilla.session import STATE_STORE_SETTING
from plantilla.sources import storage
from plantilla.sources.batches import DELETED, KeyedTable
from plantilla.sources.tables import Tables
from plantilla.specifications import load_specification
from plantilla.streaming.employees import (
    DailyChanges,
    EmployeeFileLoader,
    StreamingMart,
    stream_daily_changes,
)
from plantilla.streaming.inputs import replay_table, watch_landing_folder
from plantilla.streaming.projects import ProjectHours, stream_project_hours
from plantilla.streaming.reviews import ExitsAfterLowRating
from plantilla.workspace import Scratch
from tests.datasets import assignment, change, employee, review, write_tables
from tests.helpers import assert_matches_sql, collect_sorted, settings

JOBS = find_jobs()
RESUMABLE_JOBS = [name for name in JOBS if name.startswith("stream_")] + [
    "upsert_employee_changes"
]


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_resumes_after_mid_batch_failure_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    mark_complete = storage.mark_complete
    interrupted_folders = []

    def fail_on_second_batch(session, folder):
        """Fail once per table, after the batch is written but before the stream commits it."""
        mark_complete(session, folder)
        if folder.endswith("batch_1") and folder not in interrupted_folders:
            interrupted_folders.append(folder)
            raise InterruptedError

    monkeypatch.setattr(storage, "mark_complete", fail_on_second_batch)
    for _ in range(4):
        try:
            result = JOBS[name](spark, awkward_dir, str(tmp_path))
            break
        except (StreamingQueryException, InterruptedError):
            continue
    assert interrupted_folders
    assert_matches_sql(result, awkward_dir, load_specification(name))


def test_streaming_mart_applies_late_rows_with_lower_seq(spark, tmp_path):
    table_names = ("empleados", "proyectos_empleados", "evaluaciones")
    job = StreamingMart(spark, str(tmp_path / "job"))
    source_tables = Tables(spark, str(tmp_path / "live"))

    def append_and_run(**rows_by_table):
        batch_tables = Tables(
            spark, write_tables(tmp_path / "delivery", **rows_by_table)
        )
        for name in table_names:
            batch_tables.table(name).write.mode("append").parquet(
                source_tables.path(name)
            )
        return collect_sorted(
            job.run(
                *[
                    replay_table(source_tables, name, job.folder, batches=1)
                    for name in table_names
                ]
            ).select("sueldo")
        )

    assert (
        append_and_run(empleados=[employee(9)], proyectos_empleados=[assignment(9)])
        == []
    )
    assert append_and_run(evaluaciones=[review(9)]) == [(35_000,)]
    assert (
        append_and_run(
            empleados=[employee(5, sueldo="0"), employee(10, sueldo="50000")]
        )
        == []
    )
    assert append_and_run(empleados=[employee(1, sueldo="20000")]) == [(20_000,)]


def test_loads_files_incrementally_and_quarantines_invalid_rows(spark, tmp_path):
    # Synthetic uploads: each row after the first has one validation error.
    header = "nombre,email,departamento,puesto,sueldo,antigüedad\n"
    (tmp_path / "in").mkdir()
    job = EmployeeFileLoader(spark, str(tmp_path / "job"))
    for file_number in (1, 2):
        lines = [
            "A,a@x,D,P,20000,1",
            "A, ,D,P,20000,1",
            "A,a@x,D,P,n/d,1",
            "A,a@x,D,P,20000,31",
            "A,a@x",
        ]
        (tmp_path / "in" / f"{file_number}.csv").write_text(
            header + "\n".join(lines), "utf-8"
        )
        assert (
            job.run(watch_landing_folder(spark, str(tmp_path / "in"))).count()
            == file_number
        )
    expected = [
        ("bad_number", 2),
        ("blank_email", 2),
        ("out_of_range", 2),
        ("wrong_field_count", 2),
    ]
    assert collect_sorted(job.quarantine.read().groupBy("reason").count()) == expected


def test_split_read_of_large_upload_matches_whole_file_read(spark, tmp_path):
    # Synthetic upload: every tenth row is missing its trailing fields.
    header = "nombre,email,departamento,puesto,sueldo,antigüedad\r\n"
    lines = [
        f'"Muñoz, {n}",e{n}@x' + (",D,P,20000,1" if n % 10 else "") for n in range(400)
    ]
    (tmp_path / "in" / "day=[1]").mkdir(parents=True)
    (tmp_path / "in" / "day=[1]" / "a+b {100%}.csv").write_bytes(
        (header + "\r\n".join(lines)).encode()
    )
    (tmp_path / "in" / "small*.csv").write_bytes((header + lines[1]).encode())
    (tmp_path / "in" / "empty.csv").touch()
    uploads = watch_landing_folder(spark, str(tmp_path / "in"), files_per_batch=1)
    whole_file_loader = EmployeeFileLoader(spark, str(tmp_path / "whole"))
    split_loader = EmployeeFileLoader(
        spark, str(tmp_path / "split"), max_whole_bytes=1_000
    )
    expected = collect_sorted(whole_file_loader.run(uploads))
    # These limits make Spark reject a whole-file read of the large upload.
    limits = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with settings(spark, limits):
        assert (
            collect_sorted(split_loader.run(uploads))
            == collect_sorted(split_loader.run(uploads))
            == expected
        )
    assert len(expected) == 361 and split_loader.quarantine.read().count() == 40
    assert collect_sorted(split_loader.quarantine.read()) == collect_sorted(
        whole_file_loader.quarantine.read()
    )


def test_late_change_is_written_to_late_table_once(spark, tmp_path):
    on_time = change(1, "alta", "2025-01-01", received="2025-01-08")
    late = change(2, "alta", "2025-01-01", received="2025-01-08T00:00:00.000001")
    stream_daily_changes(
        spark,
        write_tables(tmp_path / "data", empleados_cambios=[late, on_time, late]),
        str(tmp_path),
    )
    assert collect_sorted(
        DailyChanges(spark, str(tmp_path)).late.read().select("cambio_id", "nombre")
    ) == [(2, "Ana")]


def test_deduplicates_late_records_across_batches_without_payload_in_state(
    spark, tmp_path
):
    late = change(2, "cambio", "2025-02-01", received="2025-06-01")
    changes = Tables(
        spark, write_tables(tmp_path / "data", empleados_cambios=[late, late])
    ).changes
    job = DailyChanges(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    for _ in range(2):
        changes.write.mode("append").parquet(input_dir)
        totals = job.run(spark.readStream.schema(changes.schema).parquet(input_dir))
        assert collect_sorted(totals) == [(date(2025, 2, 1), "cambio", 0, 1)]
    assert collect_sorted(job.late.read().select("cambio_id", "nombre")) == [(2, "Ana")]
    state_keys = (
        spark.read.format("statestore").load(f"{job.folder}/checkpoint").select("key.*")
    )
    assert collect_sorted(state_keys) == [(2, "cambio", date(2025, 2, 1), True)]


def test_merge_ignores_stale_updates_after_delete_and_is_idempotent(spark, tmp_path):
    feed = [
        change(1, "baja", "2025-03-01"),
        change(2, "cambio", "2025-02-01"),
        change(3, "alta", "2025-04-01"),
    ]
    tables = Tables(
        spark,
        write_tables(tmp_path / "data", empleados=[employee()], empleados_cambios=feed),
    )
    table = EmployeeTable(spark, str(tmp_path / "table"))
    table.initialize(tables.employees)
    for change_id, applied_count, expected in [
        (1, 1, []),
        (2, 0, []),
        (3, 1, [(3,)]),
        (1, 0, [(3,)]),
        (3, 0, [(3,)]),
    ]:
        with Scratch(spark, "merge") as scratch:
            assert (
                table.merge(
                    tables.changes.where(col("cambio_id") == change_id), scratch
                ).count()
                == applied_count
            )
        assert collect_sorted(table.read().select("cambio_id")) == expected


def test_keyed_table_reads_are_consistent_across_compactions_and_failed_writes(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key string, value int"),
        ["key"],
        compact_every=2,
    )
    expected = {}
    for batch_id, (key, value) in enumerate(
        [("a", 1), (None, 2), ("a", None), (None, 4), ("a", 5)]
    ):
        update_df = spark.createDataFrame(
            [(key, value, value is None)], f"key string, value int, {DELETED} boolean"
        )
        with pytest.raises(Exception, match="lost"):
            table.upsert(update_df.withColumn("value", raise_error("lost")), batch_id)
        assert dict(table.read().collect()) == expected
        table.upsert(update_df, batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {k: v for k, v in {**expected, key: value}.items() if v is not None}
        assert dict(table.read().collect()) == expected


def test_reads_and_compacts_only_affected_buckets_and_removes_old_batches(
    spark, tmp_path
):
    df = spark.range(500).select(
        col("id").cast("string").alias("key"), lit(0).alias("value")
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"], compact_every=2)
    single_row_df = df.where("key = '7'")
    table.initialize(df)
    assert (
        len(table.read().inputFiles()) == 16
        and len(table.read(near=single_row_df).inputFiles()) == 1
    )
    for batch_id in range(7):
        table.upsert(single_row_df.withColumn("value", lit(batch_id)), batch_id)
    assert sorted(folder.name for folder in tmp_path.glob("*/batch_*")) == [
        "batch_-1",
        "batch_5",
        "batch_6",
    ]
    assert len(list(tmp_path.glob("snapshots/batch_5/part=*"))) == 1
    assert dict(table.read().collect()) == {
        str(key): 6 * (key == 7) for key in range(500)
    }


def test_buckets_scale_with_table_size_and_are_sorted_for_lookups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("plantilla.sources.batches._ROWS_PER_BUCKET", 25)
    df = spark.range(500).select(
        col("id").cast("string").alias("key"), lit(0).alias("value")
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"])
    table.initialize(df)
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in tmp_path.rglob("part-*")
    ]
    assert len(keys_per_file) == 20 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert collect_sorted(table.read(near=df.where("key IN ('7', '70')"))) == [
        ("7", 0),
        ("70", 0),
    ]
    monkeypatch.setattr("plantilla.sources.batches._MAX_PROBED_KEYS", 1)
    assert {("7", 0), ("70", 0)} < set(
        collect_sorted(table.read(near=df.where("key IN ('7', '70')")))
    )


def test_exit_join_reads_only_adjacent_periods(spark, tmp_path):
    job = ExitsAfterLowRating(spark, str(tmp_path))
    schema = "email string, day date, seq long, cambio_id long"
    reviews = [
        ("a@x", date(2020, 1, 1) + timedelta(91 * seq), seq, None) for seq in range(20)
    ]
    job.commit(spark.createDataFrame(reviews, schema), 0)
    job.commit(
        spark.createDataFrame(
            [("a@x", reviews[9][1] + timedelta(90), None, 1)], schema
        ),
        1,
    )
    assert len(job.logged_near(1).inputFiles()) == 3
    assert collect_sorted(job.read().select("seq", "days_between")) == [(9, 90)]


def test_replay_splits_single_file_into_batches_and_picks_up_new_files(spark, tmp_path):
    source_tables = Tables(spark, str(tmp_path / "live data"))
    job = ProjectHours(spark, str(tmp_path / "job"))
    batch_tables = Tables(
        spark,
        write_tables(
            tmp_path / "data",
            proyectos_empleados=[assignment(seq) for seq in range(30)],
        ),
    )
    for expected_count in (30, 60):
        batch_tables.assignments.coalesce(1).write.mode("append").parquet(
            source_tables.path("proyectos_empleados")
        )
        assert (
            job.run(replay_table(source_tables, "proyectos_empleados", job.folder))
            .first()
            .n_bookings
            == expected_count
        )
        assert job.table.next_batch() >= 3


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    stream_project_hours(
        session,
        write_tables(tmp_path / "data", proyectos_empleados=[assignment()]),
        str(tmp_path),
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert session.conf.get(STATE_STORE_SETTING, None) is None
