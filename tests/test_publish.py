"""Tests for publishing, catalog registration, and partition overwrites."""

import json
from dataclasses import replace
from datetime import datetime
from functools import partial
from os.path import relpath
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, lit

from plantilla.operators.columns import MissingColumnsError
from plantilla.plans import publish
from plantilla.plans.changes import refresh_departments
from plantilla.plans.mart import employee_mart
from plantilla.plans.privacy import (
    erase_by_email,
    erase_leavers,
    pseudonymous_mart,
    open_sharded_copy,
)
from plantilla.rules import Rules
from plantilla.sources import catalog, files, jdbc, partitioned
from plantilla.sources.partitioned import PartitionedTable
from plantilla.sources.storage import UnsafeOverwriteError
from plantilla.sources.tables import Tables
from tests.datasets import change, people, write_tables
from tests.helpers import list_data_files, get_physical_plan, collect_sorted, settings

SINCE = datetime(2026, 1, 1)


def list_partition_folders(path) -> set[str]:
    return {
        folder.name.removeprefix("departamento=")
        for folder in Path(path).glob("departamento=*")
    }


def list_catalog_partitions(spark, table) -> set[str]:
    return {
        row[0].removeprefix("departamento=")
        for row in spark.sql(f"SHOW PARTITIONS {table.name}").collect()
    }


def departments(table) -> dict[str, str | None]:
    return {row.email.split("@")[0]: row.departamento for row in table.read().collect()}


@pytest.fixture
def job(spark, tmp_path) -> publish.MartJob:
    """Build a job with realistic sources: no load order, extra fields, and the export's tenure column name."""
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "empleados.csv").write_bytes(
        "nombre,email,departamento,puesto,sueldo,antigüedad,planta\r\n"
        '"Núñez, Íñigo",i@test.example,007,Mozo,31000,2,A\r\n'
        "Otro,i@test.example,Compras,Mozo,50000,9,B\r\n"
        ",stub@test.example,Compras,,0,0,C\r\n".encode()
    )
    database = catalog.create_unique_database(spark)
    jdbc_database = jdbc.get_default_database(spark)
    catalog.register_csv(spark, str(tmp_path / "csv"), database, "empleados")
    rows = [
        ("i@test.example", "Faro", 90, "Apoyo"),
        ("stub@test.example", "Faro", 10, "Apoyo"),
    ]
    jdbc.write_jdbc(
        spark.createDataFrame(
            rows, "email string, proyecto string, horas_trabajadas int, rol string"
        ),
        jdbc_database,
        "horas",
    )
    jdbc.register_jdbc(spark, jdbc_database, "horas", database, "horas_trabajadas")
    (tmp_path / "rrhh" / "notas").mkdir(parents=True)
    documents = [
        {"email": "i@test.example", "rendimiento": rating, "origen": {"app": 1}}
        for rating in ("Medio", "Alto")
    ]
    (tmp_path / "rrhh" / "notas" / "0.json").write_text(
        "\n".join(map(json.dumps, documents))
    )
    return publish.MartJob(
        "test",
        database,
        "empleados",
        database,
        "horas",
        str(tmp_path),
        "rrhh",
        "notas",
        str(tmp_path / "out"),
    )


def test_mart_job_reads_csv_jdbc_and_json_and_is_idempotent(spark, job):
    employee = ("Núñez, Íñigo", "i@test.example", "007", "Mozo", 31000, 2)
    expected = [(*employee, "Faro", 90, "Apoyo", "Alto", None, None, "Alto", "Medio")]
    for _ in range(2):
        assert (
            collect_sorted(
                publish.run_mart_job(spark, job, database=job.employees_database)
            )
            == expected
        )
        counts = spark.sql(
            f"SELECT departamento, COUNT(*) FROM {job.employees_database}.empleados_final GROUP BY 1"
        )
        assert collect_sorted(counts) == [("007", 1)]


def test_mart_job_ignores_inferred_csv_types_and_quarantines_malformed_lines(
    spark, job, tmp_path, caplog
):
    # Synthetic rows: a multiline name, a salary in scientific notation, and a salary whose comma adds a field.
    lines = [
        '"Ana\nGil",a@x,007,Mozo,31000,2',
        "Exp,b@x,010,Mozo,3e4,2",
        "Sep,c@x,010,Mozo,40,000,2",
        "Eva,d@x,010,Mozo,40000,2",
    ]
    (tmp_path / "plain.csv").write_text(
        "\N{BYTE ORDER MARK}nombre,email,departamento,puesto,sueldo,antigüedad\n"
        + "\n".join(lines),
        "utf-8",
    )
    (tmp_path / "horas.csv").write_text(
        "email,proyecto,horas_trabajadas,rol\n"
        + "".join(f"{user}@x,01,9,R\n" for user in "abcd")
    )
    (tmp_path / "rrhh" / "notas" / "1.json").write_text(
        "\n".join(json.dumps({"email": f"{user}@x"}) for user in "abcd")
    )
    for register in (catalog.register_csv, publish.register_location):
        register(
            spark, str(tmp_path / "plain.csv"), job.employees_database, "empleados"
        )
        register(spark, str(tmp_path / "horas.csv"), job.assignments_database, "horas")
        mart = publish.run_mart_job(spark, job).select(
            "nombre", "departamento", "sueldo", "proyecto"
        )
        assert collect_sorted(mart) == [
            ("Ana\nGil", "007", 31_000, "01"),
            ("Eva", "010", 40_000, "01"),
        ]
        (rejected,) = spark.read.parquet(
            f"{job.output_path}/_quarantine/lines"
        ).collect()
        assert (rejected.source, rejected.line.strip()) == ("empleados", lines[2])
    assert "1 lines with a wrong number of fields" in caplog.text


def test_register_csv_infers_column_types(spark, tmp_path):
    (tmp_path / "types.csv").write_text(
        "texto,entero,largo,real,mezcla\na,1,1,1,1\nb,,3000000000,2.5,x\n"
    )
    table = spark.table(
        catalog.register_csv(
            spark, str(tmp_path), catalog.create_unique_database(spark), "tipos"
        )
    )
    assert [dtype for _, dtype in table.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
        "string",
    ]


def test_restores_table_from_registry_without_catalog_or_sources(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "data", **people(a="007", b="I+D/Calidad", c=""))
    database = catalog.create_unique_database(spark)
    output = str(tmp_path / "mart")
    registry = str(tmp_path / "registry")
    publish.publish_lasting_table(spark, data_dir, output, registry, database)
    assert (
        "catalog is in memory" in caplog.text
        and "antigüedad" in spark.read.parquet(output).columns
    )
    files_before = list_data_files(output)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    write_tables(tmp_path / "data")

    table = PartitionedTable.restore(
        spark.newSession(), registry, database, publish.MART_TABLE
    )
    restored_df = spark.sql(f"SELECT departamento, `antigüedad` FROM {table.name}")
    assert (
        collect_sorted(restored_df) == [("007", 3), ("I+D/Calidad", 3), (None, 3)]
        and list_data_files(output) == files_before
    )
    with pytest.raises(LookupError, match="otra"):
        PartitionedTable.restore(spark, registry, database, "otra")


def test_missing_columns_raise_and_preserve_previous_output(spark, job, tmp_path):
    publish.run_mart_job(spark, job)
    files_before = list_data_files(job.output_path)
    (tmp_path / "short.csv").write_text("nombre,email\nAna,a@test.example\n")
    catalog.register_csv(
        spark, str(tmp_path / "short.csv"), job.employees_database, "empleados"
    )
    with pytest.raises(
        MissingColumnsError, match="departamento, puesto, sueldo, antiguedad"
    ):
        publish.run_mart_job(spark, job)
    assert list_data_files(job.output_path) == files_before


def test_mart_job_does_not_overwrite_sources(spark, job, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(UnsafeOverwriteError, match="csv|rrhh"):
        publish.run_mart_job(spark, replace(job, output_path=str(tmp_path)))
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "write",
    [
        files.write_parquet,
        files.write_csv,
        files.write_json,
        partial(files.write_partitioned_parquet, by=["grupo"]),
    ],
    ids=["parquet", "csv", "json", "partitioned"],
)
def test_writer_overwrites_only_its_own_output(spark, tmp_path, write):
    df = spark.range(3).withColumn("grupo", lit("a:b/c"))
    output = tmp_path / "out"
    write(df, str(output))
    staging_dirs = [output / "_temporary", output / ".spark-staging-1"]
    for folder in staging_dirs:
        folder.mkdir()
    write(df, str(output))
    assert not any(folder.exists() for folder in staging_dirs)

    unrelated_file = output / "notas.txt"
    unrelated_file.write_text("keep")
    paths_before = set(output.rglob("*"))
    for path in (output, unrelated_file):
        with pytest.raises(UnsafeOverwriteError, match="notas.txt"):
            write(df, str(path))
    assert (
        set(output.rglob("*")) == paths_before and unrelated_file.read_text() == "keep"
    )


def test_mart_job_rejects_empty_settings():
    with pytest.raises(ValueError, match="reviews_database, output_path"):
        publish.MartJob("name", "a", "b", "c", "d", "e", "", "g", "")


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    mart = employee_mart(
        spark,
        write_tables(
            tmp_path / "data", **people(a="Compras", b="a/b", c="", d=None, e="007")
        ),
    )
    table = publish.mart_table(spark, str(tmp_path / "mart"))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(mart)
        assert departments(table) == {
            "a": "Compras",
            "b": "a/b",
            "c": None,
            "d": None,
            "e": "007",
        }
        table.overwrite(mart.where("departamento = '007'"))
        assert departments(table) == {"e": "007"}
        assert (
            list_partition_folders(table.path)
            == list_catalog_partitions(spark, table)
            == {"007"}
        )
        table.overwrite(mart.limit(0))
        assert (
            table.read().count(),
            table.scan().count(),
            len(table.read().columns),
        ) == (0, 0, 14)


def test_register_is_idempotent(spark, small_dir):
    table = publish.published_mart(spark, small_dir)
    state_before = list_data_files(table.path), list_catalog_partitions(spark, table)
    table.register()
    assert (
        list_data_files(table.path),
        list_catalog_partitions(spark, table),
    ) == state_before
    assert collect_sorted(spark.sql(f"SHOW TBLPROPERTIES {table.name}")) == [
        ("has_encrypted_data", "false")
    ]


def test_overwrite_recreates_table_only_when_location_or_schema_changes(
    spark, tmp_path
):
    mart = employee_mart(
        spark, write_tables(tmp_path / "data", **people(a="Uno", b="Dos"))
    )
    database = catalog.create_unique_database(spark)
    old_path = str(tmp_path / "first")
    new_path = str(tmp_path / "año 100%")
    publish.mart_table(spark, old_path, database).overwrite(mart)
    files_before = list_data_files(old_path)

    table = publish.mart_table(spark, new_path, database)
    table.overwrite(mart.where("departamento = 'Dos'"))
    assert (
        departments(table) == {"b": "Dos"} and list_data_files(old_path) == files_before
    )

    # This property would be lost if an unchanged table were recreated.
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('note' = 'kept')")
    table.overwrite(mart)
    assert ("note", "kept") in collect_sorted(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )

    publish.mart_table(spark, new_path, database, Rules(drop_rating=True)).overwrite(
        mart
    )
    assert "rendimiento" not in spark.table(table.name).columns


def test_catalog_and_writers_resolve_relative_paths_consistently(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **people(a="Uno"))
    database = catalog.create_unique_database(spark)
    mart_path = relpath(tmp_path / "mart")
    csv_path = relpath(tmp_path / "csv")
    assert publish.publish_mart(spark, relpath(data_dir)).count() == 1
    assert (
        publish.register_mart_table(spark, data_dir, mart_path, database).count() == 1
    )
    files.write_csv(spark.range(3), csv_path)
    assert (
        spark.table(catalog.register_csv(spark, csv_path, database, "numbers")).count()
        == 3
    )


def test_partition_discovery_keeps_numeric_department_as_string(spark, tmp_path):
    publish.publish_mart(
        spark,
        write_tables(tmp_path / "data", **people(a="007")),
        str(tmp_path / "mart"),
    )
    table_name = catalog.register_parquet(
        spark, str(tmp_path / "mart"), catalog.create_unique_database(spark), "found"
    )
    assert collect_sorted(spark.table(table_name).select("departamento")) == [("007",)]


def test_csv_read_fails_on_column_order_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "email,sueldo,antigüedad\na@test.example,30000,2\n".encode()
    )
    (tmp_path / "b.csv").write_bytes(
        '"email","sueldo","antigüedad"\r\nb@test.example,40000,3'.encode("utf-8-sig")
    )
    database = catalog.create_unique_database(spark)
    table = spark.table(
        catalog.register_csv(
            spark, str(tmp_path), database, "empleados", inferSchema="false"
        )
    )
    assert table.count() == 2 and collect_sorted(table.select("sueldo")) == [
        ("30000",),
        ("40000",),
    ]

    (tmp_path / "c.csv").write_bytes(
        "email,antigüedad,sueldo\nc@test.example,4,50000\n".encode()
    )
    with pytest.raises(Exception, match="header does not conform"):
        catalog.scan_catalog_table(spark, database, "empleados").collect()


def test_register_does_not_drop_managed_table(spark, small_dir):
    database = catalog.create_unique_database(spark)
    spark.range(3).write.saveAsTable(f"{database}.taken")
    with pytest.raises(ValueError, match="managed"):
        catalog.register_parquet(
            spark, Tables(spark, small_dir).path("puestos"), database, "taken"
        )
    assert spark.table(f"{database}.taken").count() == 3


def test_department_extract_uses_partition_pruning(spark, small_dir):
    assert "PartitionFilters: [isnotnull(departamento" in get_physical_plan(
        publish.department_extract(spark, small_dir)
    )
    assert publish.department_extract(spark, small_dir, "Ninguno").isEmpty()


def test_output_files_exclude_dropped_and_pii_columns(spark, small_dir, tmp_path):
    publish.mart_without_rating(spark, small_dir, str(tmp_path / "short"))
    assert "rendimiento" not in spark.read.parquet(str(tmp_path / "short")).columns
    pseudonymous_mart(spark, small_dir, str(tmp_path / "safe"), secret="made-up-secret")
    pii_columns = {"nombre", "email", "sueldo", "feedback_ultimo_mes"}
    assert not pii_columns & set(spark.read.parquet(str(tmp_path / "safe")).columns)
    assert not any(
        b"made-up-secret" in file.read_bytes() for file in (tmp_path / "safe").iterdir()
    )


@pytest.fixture
def awaiting_refresh(spark, tmp_path):
    """Return a published mart and a callable applying a transfer, two exits that empty partitions, and a no-op."""
    feed = [
        change(1, "cambio", "2026-02-01", "a@test.example", departamento="Nuevo"),
        change(2, "baja", "2026-02-01", "c@test.example"),
        change(3, "baja", "2026-02-01", "d@test.example"),
        change(4, "cambio", "2026-02-01", "e@test.example", departamento="Quieto"),
    ]
    sources = people(a="Uno", b="Uno", c="I+D/it's", d=None, e="Quieto")
    data_dir = write_tables(tmp_path / "data", empleados_cambios=feed, **sources)
    tables = Tables(spark, data_dir)
    table = publish.published_mart(spark, data_dir)
    return table, lambda: refresh_departments(
        table, tables.assignments, tables.reviews, tables.changes, SINCE
    )


@pytest.mark.parametrize("max_named", [partitioned.MAX_NAMED_PARTITIONS, 2])
def test_refresh_rewrites_only_changed_partitions(
    spark, awaiting_refresh, monkeypatch, max_named
):
    monkeypatch.setattr(partitioned, "MAX_NAMED_PARTITIONS", max_named)
    table, refresh = awaiting_refresh
    unchanged_files = list_data_files(f"{table.path}/departamento=Quieto")
    assert {name for (name,) in refresh().collect()} == {
        "Uno",
        "Nuevo",
        "I+D/it's",
        None,
    }
    assert departments(table) == {"a": "Nuevo", "b": "Uno", "e": "Quieto"}
    assert (
        list_partition_folders(table.path)
        == list_catalog_partitions(spark, table)
        == {"Uno", "Nuevo", "Quieto"}
    )
    assert list_data_files(f"{table.path}/departamento=Quieto") == unchanged_files
    files_after = list_data_files(table.path)
    assert refresh().isEmpty() and list_data_files(table.path) == files_after


def test_interrupted_refresh_completes_on_retry(awaiting_refresh, monkeypatch):
    table, refresh = awaiting_refresh
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_empty_partition", stop)
        refresh()
    # Simulate the worst case: a partition was cleared but its replacement files were never written.
    for file in Path(table.path, "departamento=Uno").glob("part-*"):
        file.unlink()
    refresh()
    assert departments(table) == {"a": "Nuevo", "b": "Uno", "e": "Quieto"}
    assert list_partition_folders(table.path) == {"Uno", "Nuevo", "Quieto"}


def test_interrupted_erasure_purges_records_on_retry(spark, tmp_path, monkeypatch):
    feed = [
        change(1, "baja", "2025-01-01", " A@test.example"),
        change(2, "baja", "2025-01-01", "b@test.example"),
    ]
    feed.append(change(3, "alta", "2025-02-01", "B@test.example"))
    data_dir = write_tables(
        tmp_path / "data", empleados_cambios=feed, **people(a="Uno", b="Uno", c="Dos")
    )
    inputs_before = {file: file.read_bytes() for file in Path(data_dir).iterdir()}
    output = str(tmp_path / "copies")
    database = catalog.create_unique_database(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_empty_partition", stop)
        erase_leavers(spark, data_dir, output, database, rows_per_shard=1)
    assert erase_leavers(spark, data_dir, output, database).count() == 6

    stored_df = spark.read.schema("email string").parquet(
        *[f"{output}/{file}" for file in list_data_files(output)]
    )
    assert collect_sorted(stored_df.distinct()) == [
        ("b@test.example",),
        ("c@test.example",),
    ]
    employees = Tables(spark, data_dir).employees
    sharded_copy = open_sharded_copy(
        employees, f"{output}/empleados", database, "empleados"
    )
    assert collect_sorted(
        sharded_copy.read().select(*employees.columns)
    ) == collect_sorted(employees.where("seq > 0"))
    assert (
        erase_by_email(sharded_copy, spark.range(1).select(lit("a@test.example"))) == 0
    )
    assert inputs_before == {
        file: file.read_bytes() for file in Path(data_dir).iterdir()
    }


def test_erasing_one_email_rewrites_only_its_shard(spark, tmp_path):
    source_df = spark.range(400).select(
        col("id").alias("seq"), format_string("p%d@test.example", "id").alias("email")
    )
    sharded_copy = open_sharded_copy(
        source_df,
        str(tmp_path / "copy"),
        catalog.create_unique_database(spark),
        "copia",
        rows_per_shard=20,
    )
    files_before = list_data_files(sharded_copy.path)
    assert (
        erase_by_email(sharded_copy, spark.range(1).select(lit("p7@test.example"))) == 1
    )
    assert (
        len(files_before) == 20
        and len(files_before.items() - list_data_files(sharded_copy.path).items()) == 1
    )
    assert sharded_copy.read().count() == 399

    # Corrupt the other shards to verify that they are not read.
    for name in files_before.keys() & list_data_files(sharded_copy.path).keys():
        Path(sharded_copy.path, name).write_bytes(b"?" * 100)
    assert (
        erase_by_email(sharded_copy, spark.range(1).select(lit("p7@test.example"))) == 0
    )


def stop(*_):
    raise InterruptedError
