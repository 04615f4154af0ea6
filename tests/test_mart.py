"""Tests for the mart's business rules, each based on one employee with one assignment and one review."""

import pytest

from plantilla.operators.columns import MissingColumnsError
from plantilla.plans.mart import active_employees, build_mart, employee_mart
from plantilla.plans.quality import rejected_rows
from plantilla.rules import Rules
from plantilla.sources.tables import Tables
from tests.datasets import assignment, employee, review, write_tables
from tests.helpers import get_physical_plan, collect_sorted

# name: (employee rows, assignment rows, review rows, expected mart values or None if the employee is excluded)
CASES = {
    "first row wins": (
        [{"puesto": "Uno"}, {"puesto": "Dos"}],
        [{}],
        [{}],
        {"puesto": "Uno"},
    ),
    "invalid first row loses the person": ([{"sueldo": "0"}, {}], [{}], [{}], None),
    "hours are not summed": (
        [{}],
        [{"horas_trabajadas": 100}, {"horas_trabajadas": 50}],
        [{}],
        {"horas_trabajadas": 100},
    ),
    "missing name and title stay": (
        [{"nombre": None, "puesto": ""}],
        [{}],
        [{}],
        {"nombre": None, "puesto": ""},
    ),
    "fraction is cut": (
        [{"sueldo": " 30000.9 "}],
        [{}],
        [{}],
        {"sueldo": 30_000, "categoria_sueldo": "Medio"},
    ),
    "exponent is no number": ([{"sueldo": "3e4"}], [{}], [{}], None),
    "lower bounds are included": (
        [{"sueldo": "15000", "antiguedad": "0"}],
        [{"horas_trabajadas": 0}],
        [{}],
        {},
    ),
    "upper bounds are included": (
        [{"sueldo": "120000", "antiguedad": "30"}],
        [{"horas_trabajadas": 250}],
        [{}],
        {},
    ),
    "salary too low": ([{"sueldo": "14999"}], [{}], [{}], None),
    "salary too high": ([{"sueldo": "120001"}], [{}], [{}], None),
    "tenure too long": ([{"antiguedad": "31"}], [{}], [{}], None),
    "tenure missing": ([{"antiguedad": None}], [{}], [{}], None),
    "too many hours": ([{}], [{"horas_trabajadas": 251}], [{}], None),
    "no assignment": ([{}], [], [{}], None),
    "no review": ([{}], [{}], [], None),
    "bad date stays text": (
        [{}],
        [{}],
        [{"fecha_ultima_evaluacion": "2025-02-30"}],
        {"fecha_ultima_evaluacion": "2025-02-30"},
    ),
    "level copies rating": (
        [{}],
        [{}],
        [{"rendimiento": "bajo "}],
        {"nivel_rendimiento": "bajo "},
    ),
}


@pytest.fixture(scope="module")
def mart_by_case(spark, tmp_path_factory):
    tables = {}
    row_factories = {
        "empleados": employee,
        "proyectos_empleados": assignment,
        "evaluaciones": review,
    }
    for index, (name, make_row) in enumerate(row_factories.items()):
        rows = [
            {"email": case, **values}
            for case, sources in CASES.items()
            for values in sources[index]
        ]
        tables[name] = [make_row(seq, **values) for seq, values in enumerate(rows)][
            ::-1
        ]
    data_dir = write_tables(tmp_path_factory.mktemp("cases"), **tables)
    return {row.email: row.asDict() for row in employee_mart(spark, data_dir).collect()}


@pytest.mark.parametrize("case", CASES)
def test_rule(mart_by_case, case):
    expected = CASES[case][-1]
    assert (
        case not in mart_by_case
        if expected is None
        else expected.items() <= mart_by_case[case].items()
    )


def test_emails_match_exactly_and_only_spaces_are_blank(spark, tmp_path):
    shared_emails = [None, "", "  ", "\t"]
    data_dir = write_tables(
        tmp_path,
        empleados=[
            employee(seq, email)
            for seq, email in enumerate([*shared_emails, " a@x", "A@X"])
        ],
        proyectos_empleados=[
            assignment(seq, email) for seq, email in enumerate([*shared_emails, "a@x"])
        ],
        evaluaciones=[
            review(seq, email) for seq, email in enumerate([*shared_emails, "a@x"])
        ],
    )
    assert collect_sorted(employee_mart(spark, data_dir).select("email")) == [("\t",)]


def test_all_missing_columns_are_reported_in_one_error(spark, small_dir):
    employees, assignments, reviews = Tables(spark, small_dir).sources.values()
    with pytest.raises(MissingColumnsError) as error:
        build_mart(
            employees.drop("sueldo", "puesto"),
            assignments.drop("horas_trabajadas"),
            reviews,
        )
    assert error.value.missing == {
        "employees": ["puesto", "sueldo"],
        "assignments": ["horas_trabajadas"],
    }


def test_active_employees_does_not_require_tenure_column(spark, small_dir, tmp_path):
    Tables(spark, small_dir).employees.drop("antiguedad").write.parquet(
        str(tmp_path / "empleados.parquet")
    )
    assert (
        active_employees(spark, str(tmp_path)).count()
        == active_employees(spark, small_dir).count()
    )


def test_bounds_are_configurable_but_inactive_employees_are_always_excluded(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        empleados=[employee(1, "a", sueldo="5"), employee(2, "b", sueldo="0")],
        proyectos_empleados=[assignment(1, "a"), assignment(2, "b")],
        evaluaciones=[review(1, "a"), review(2, "b")],
    )
    assert collect_sorted(
        employee_mart(spark, data_dir, Rules(salary=(0, 10))).select("email")
    ) == [("a",)]


def test_each_source_is_shuffled_once_after_a_local_dedup(
    spark, as_on_a_cluster, small_dir
):
    plan = get_physical_plan(employee_mart(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("1, Partial") == 3


def test_unselected_feedback_column_is_pruned(spark, small_dir):
    assert "feedback" not in get_physical_plan(
        employee_mart(spark, small_dir).select("email", "rendimiento")
    )


def test_every_source_row_is_in_the_mart_or_in_the_quarantine(
    spark, awkward_dir, tmp_path
):
    rejected_rows(spark, awkward_dir, str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    mart_count = employee_mart(spark, awkward_dir).count()
    for name, source in Tables(spark, awkward_dir).sources.items():
        rejected = quarantined.where(quarantined.source_table == name).select(
            *source.columns
        )
        assert rejected.exceptAll(source).isEmpty()
        assert rejected.count() + mart_count == source.count()
