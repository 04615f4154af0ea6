import csv
import json
import os
import shlex
from types import SimpleNamespace

import pytest

from plantilla import cli, workspace
from plantilla.plans.publish import MartTooSmallError
from plantilla.sources import jdbc
from tests.helpers import list_data_files, collect_sorted, settings


@pytest.fixture
def run(spark):
    def run_command(command: str) -> None:
        args = cli.build_parser().parse_args(shlex.split(command))
        args.handler(spark, args)

    return run_command


def build_publish_command(sample_dir, output_path, assignments_from=None) -> str:
    database = workspace.make_unique_name("test")
    return f"""publish --job-name trial --output-path {output_path}
        --employees-database {database} --employees-table empleados --employees-from {sample_dir}/empleados
        --assignments-database {database} --assignments-table proyectos
        --assignments-from '{assignments_from or f"{sample_dir}/proyectos_empleados"}'
        --reviews-connection {sample_dir} --reviews-database rrhh --reviews-collection evaluaciones"""


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.find_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_cli_arguments_to_job(spark, run, small_dir, tmp_path):
    run(
        f"run overdue_reviews {small_dir} --as-of 2025-06-30 --max-days 200 --save {tmp_path}/out"
    )
    reviewed = spark.read.parquet(str(tmp_path / "out")).dropna().collect()
    assert reviewed and all(
        row.days_since > 200 and str(row.last_review) < "2025" for row in reviewed
    )


def test_generated_sources_are_published_and_queried(spark, run, tmp_path, capsys):
    run(f"generate {tmp_path}/sample --employees 80")
    run(build_publish_command(tmp_path / "sample", tmp_path / "mart"))
    assert "80 employees published" in capsys.readouterr().out
    headcount_sql = (
        "SELECT departamento, count(*) AS n FROM empleados_final GROUP BY departamento"
    )
    run(f"sql {tmp_path}/mart '{headcount_sql}' --save {tmp_path}/counts")
    counts = dict(spark.read.parquet(f"{tmp_path}/counts").collect())
    assert len(counts) == 6 and sum(counts.values()) == 80


def test_semicolon_delimited_latin_1_csv_produces_same_mart(spark, run, tmp_path):
    sample_dir = tmp_path / "usual"
    export_dir = tmp_path / "exported"
    run(f"generate {sample_dir} --employees 80")
    for index, file in enumerate(sample_dir.glob("*/part-*.csv")):
        (table_dir := export_dir / file.parent.name).mkdir(parents=True, exist_ok=True)
        with file.open(encoding="utf-8") as src, (table_dir / f"{index}.csv").open(
            "w", encoding="latin-1"
        ) as dst:
            csv.writer(dst, delimiter=";").writerows(csv.reader(src))
    run(build_publish_command(sample_dir, tmp_path / "expected"))
    options = f"--reviews-connection {sample_dir} --csv-separator ';' --csv-encoding ISO-8859-1"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        run(f"{build_publish_command(export_dir, tmp_path / 'mart')} {options}")
    expected, mart = (
        collect_sorted(spark.read.parquet(str(tmp_path / name)))
        for name in ("expected", "mart")
    )
    assert mart == expected and len(mart) == 80 and not str(mart).isascii()


def test_publish_files_registers_mart_for_later_runs(spark, run, tmp_path, capsys):
    def publish_files(sample_dir: str) -> None:
        input_args = f"--employees {sample_dir}/empleados --assignments {sample_dir}/proyectos_empleados"
        input_args += f" --reviews {sample_dir}/evaluaciones"
        options = f"--register-in {database} --registry {tmp_path}/registry --accented-tenure --min-share 0.5"
        run(f"publish-files {input_args} --output {tmp_path}/out {options}")

    database = workspace.make_unique_name("test")
    for size in (60, 5):
        run(f"generate {tmp_path}/{size} --employees {size}")
    publish_files(f"{tmp_path}/60")
    assert "60 employees published" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").isEmpty()
    with pytest.raises(MartTooSmallError, match="5 rows.* 60"):
        publish_files(f"{tmp_path}/5")

    spark.sql(f"DROP TABLE {database}.empleados_final")
    count_sql_prefix = 'SELECT count(`antigüedad`) AS n, count_if(nombre LIKE "Duplicado%") AS dirty FROM'
    run(
        f"query {tmp_path}/registry {database} '{count_sql_prefix} {database}.empleados_final' --save {tmp_path}/by_name"
    )
    run(
        f"sql {tmp_path}/out/mart '{count_sql_prefix} empleados_final' --save {tmp_path}/by_path"
    )
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/by_name", f"{tmp_path}/by_path"))
        == [(60, 0)] * 2
    )


def test_publish_reads_assignments_over_jdbc(spark, run, tmp_path, capsys):
    run(f"generate {tmp_path}/sample --employees 20")
    database = jdbc.get_default_database(spark)
    assignments = spark.read.csv(
        f"{tmp_path}/sample/proyectos_empleados", header=True, inferSchema=True
    )
    jdbc.write_jdbc(assignments.limit(15), database, "proyectos")
    run(
        build_publish_command(tmp_path / "sample", tmp_path / "mart", database.url)
        + " --split-by horas_trabajadas"
    )
    assert "15 employees published" in capsys.readouterr().out


def test_mart_below_min_share_does_not_overwrite_published_mart(run, tmp_path):
    for size in (40, 10):
        run(f"generate {tmp_path}/{size} --employees {size}")
    run(build_publish_command(tmp_path / "40", tmp_path / "mart") + " --min-share 0.5")
    published_files = list_data_files(tmp_path / "mart")
    with pytest.raises(MartTooSmallError, match="10 rows.* 40"):
        run(
            build_publish_command(tmp_path / "10", tmp_path / "mart")
            + " --min-share 0.5"
        )
    assert list_data_files(tmp_path / "mart") == published_files


def test_publish_files_keeps_first_row_per_email_and_quarantines_malformed_rows(
    spark, run, tmp_path
):
    # Synthetic uploads with a conflicting duplicate row for one email and a truncated row.
    uploads = {
        "employees": "nombre,email,departamento,puesto,sueldo,antigüedad\nZ,a@x,IT,P,45000,1\nA,a@x,IT,P,20000,1\nB,b",
        "assignments": "email,proyecto,horas_trabajadas,rol\na@x,Faro,90,Apoyo\n",
        "reviews": json.dumps([{"email": "a@x", "rendimiento": "Alto"}], indent=2),
    }
    for name, content in uploads.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "upload").write_text(content, "utf-8")
    run(
        f"publish-files --output {tmp_path}/out "
        + " ".join(f"--{name} {tmp_path}/{name}" for name in uploads)
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/mart").select("nombre", "categoria_sueldo")
    ) == [("Z", "Medio")]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line")
    ) == [("B,b",)]


def test_deduplication_keeps_oldest_upload_regardless_of_filename(spark, run, tmp_path):
    # Synthetic uploads for a single employee. Each file contains its index in arrival order.
    uploads = {
        "employees": "nombre,email,departamento,puesto,sueldo,antigüedad\nPLACE,a@x,IT,P,45000,1",
        "assignments": "email,proyecto,horas_trabajadas,rol\na@x,PLACE,90,Apoyo",
        "reviews": json.dumps([{"email": "a@x", "rendimiento": "PLACE"}]),
    }
    for name, content in uploads.items():
        (tmp_path / name).mkdir()
        for arrival_index, filename in enumerate("dhagbfce"):
            file = tmp_path / name / filename
            file.write_text(content.replace("PLACE", str(arrival_index)), "utf-8")
            os.utime(file, (1_700_000_000 + arrival_index,) * 2)
    run(
        f"publish-files --output {tmp_path}/out "
        + " ".join(f"--{name} {tmp_path}/{name}" for name in uploads)
    )
    mart = spark.read.parquet(f"{tmp_path}/out/mart")
    assert collect_sorted(mart.select("nombre", "proyecto", "rendimiento")) == [
        ("0", "0", "0")
    ]


def test_publish_reports_missing_required_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["publish", "--job-name", "nightly"])
    missing_args = capsys.readouterr().err.split("required:")[1]
    assert missing_args.count("--") == 8 and "--output-path" in missing_args


def test_cluster_session_does_not_fall_back_to_local_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.make_scratch_path(cluster_session, "job")
    with pytest.raises(RuntimeError, match=jdbc.URL_CONF_KEY):
        jdbc.get_default_database(cluster_session)
