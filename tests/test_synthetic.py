from collections import Counter
from datetime import date

import pytest

from plantilla.plans import synthetic
from plantilla.plans.mart import build_mart
from plantilla.schemas import RATINGS, VERDICTS
from plantilla.sources.tables import Tables
from tests.helpers import assert_same_rows, collect_sorted

N = 12_000


def assert_uniform(values, categories):
    counts = Counter(values)
    assert counts.keys() == set(categories)
    expected = counts.total() / len(categories)
    assert all(abs(count - expected) < 5 * expected**0.5 for count in counts.values())


def test_employees_have_unique_emails_and_titles_matching_department(spark):
    rows = synthetic.generate_employees(spark, N).collect()
    assert [row.email for row in rows] == [
        f"empleado{number:04}@corp.example" for number in range(1, N + 1)
    ]
    assert all(row.nombre and 22_000 <= row.sueldo <= 65_000 for row in rows)
    assert_uniform((row.antiguedad for row in rows), range(16))
    assert_uniform((row.departamento for row in rows), synthetic.TITLES_BY_DEPARTMENT)
    for department, titles in synthetic.TITLES_BY_DEPARTMENT.items():
        assert_uniform(
            (row.puesto for row in rows if row.departamento == department), titles
        )


def test_assignment_values_are_uniform_and_independent(spark):
    rows = synthetic.generate_assignments(spark, N).collect()
    assert_uniform((row.horas_trabajadas for row in rows), range(80, 181))
    assert_uniform(
        ((row.proyecto, row.rol) for row in rows),
        [(p, r) for p in synthetic.PROJECTS for r in synthetic.ROLES],
    )


def test_reviews_are_recent_and_verdicts_are_independent_of_rating(spark):
    rows = synthetic.generate_reviews(spark, N).collect()
    assert_uniform(
        (
            (date(2026, 1, 1) - date.fromisoformat(row.fecha_ultima_evaluacion)).days
            for row in rows
        ),
        range(5, 91),
    )
    pairs = ((row.rendimiento, row.feedback_ultimo_mes.split(". ")[0]) for row in rows)
    assert_uniform(
        pairs, [(rating, verdict) for rating in RATINGS for verdict in VERDICTS]
    )


@pytest.mark.parametrize(
    "generate",
    [
        synthetic.generate_employees,
        synthetic.generate_assignments,
        synthetic.generate_reviews,
    ],
)
def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch, generate):
    baseline = collect_sorted(generate(spark, 200))
    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 15)
    assert (
        collect_sorted(generate(spark, 200))
        == baseline
        != collect_sorted(generate(spark, 200, seed=43))
    )


def test_synthetic_sources_join_into_complete_mart(spark, small_dir, tmp_path):
    employee_count = Tables(spark, small_dir).employees.count()
    for _ in range(2):
        employees = synthetic.synth_employees(
            spark, small_dir, str(tmp_path / "employees")
        )
    assert_same_rows(
        employees.collect(),
        synthetic.append_dirty_rows(
            synthetic.generate_employees(spark, employee_count)
        ).collect(),
    )
    assert employees.count() == employee_count + 2
    assignments = synthetic.synth_assignments(spark, small_dir)
    reviews = synthetic.synth_reviews(spark, small_dir)
    assert build_mart(employees, assignments, reviews).count() == employee_count


def test_published_mart_matches_generated_data(spark, small_dir, tmp_path):
    employee_count = spark.read.parquet(f"{small_dir}/empleados.parquet").count()
    generators = (
        synthetic.generate_employees,
        synthetic.generate_assignments,
        synthetic.generate_reviews,
    )
    expected = build_mart(
        *(generate(spark, employee_count) for generate in generators)
    ).collect()
    synthetic.write_sample_uploads(spark, 3, f"{tmp_path}/uploads", seed=1)
    assert_same_rows(
        synthetic.generate_and_publish_mart(spark, small_dir, str(tmp_path)).collect(),
        expected,
    )
    assert (
        len(expected) == employee_count
        and spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()
    )
