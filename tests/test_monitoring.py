"""Test cases that never occur in clean data. The specification tests cover these jobs on normal and edge-case data."""

from datetime import date

from plantilla.plans.history import joiner_retention
from plantilla.plans.mart import employee_mart
from plantilla.plans.monitoring import audit_mart
from plantilla.plans.repairs import review_date_repairs
from plantilla.rules import Rules
from tests.datasets import change, people, review, write_tables
from tests.helpers import assert_same_rows


def get_failure_counts(audit_df) -> dict[str, int]:
    return {row.check_name: row.n_failed for row in audit_df.collect() if row.n_failed}


def test_audit_detects_corrupted_rows_and_custom_rule_violations(spark, tmp_path):
    mart_df = employee_mart(
        spark, write_tables(tmp_path, **people(a="X", b="X", c=None))
    )
    assert get_failure_counts(audit_mart(mart_df)) == {"missing_department": 1}
    corrupted_df = mart_df.union(
        mart_df.where("departamento = 'X'").replace("Medio", "Bajo", "categoria_sueldo")
    )
    expected = {
        "repeated_email": 2,
        "wrong_salary_band": 2,
        "number_out_of_range": 5,
        "missing_department": 1,
    }
    assert (
        get_failure_counts(audit_mart(corrupted_df, Rules(hours=(0, 99)))) == expected
    )


def test_date_repairs_parse_nonstandard_formats_day_first(spark, tmp_path):
    parseable = [
        "07/03/2025",
        "7/3/2025",
        " 2025-03-07",
        "2025-3-7",
        "2025-03-07T23:30:00Z",
    ]
    unparseable = ["03/13/2025", "2025-02-30", "01/01/0000", "2025-03", "pendiente"]
    rows = [
        review(seq, fecha_ultima_evaluacion=text)
        for seq, text in enumerate([*parseable, *unparseable, " ", None])
    ]
    result_df = review_date_repairs(
        spark, write_tables(tmp_path, evaluaciones=[*rows, review(99)])
    )
    suggested_dates = dict(
        result_df.select("fecha_ultima_evaluacion", "suggested_date").collect()
    )
    assert suggested_dates == dict.fromkeys(
        parseable, date(2025, 3, 7)
    ) | dict.fromkeys(unparseable)


def test_retention_right_censors_recent_joiners(spark, tmp_path):
    changes = [change(i, "alta", "2025-01-01", email) for i, email in enumerate("abc")]
    changes += [
        change(3, "alta", "2025-12-20", "d"),
        change(4, "baja", "2025-01-10", "a"),
    ]
    changes += [
        change(5, "baja", "2025-02-10", "b"),
        change(6, "baja", "2024-06-01", "c"),
    ]
    result_df = joiner_retention(
        spark, write_tables(tmp_path, empleados_cambios=changes)
    ).drop("departamento")
    periods_without_exits = [(period, 1, 0, 0.375) for period in range(2, 13)]
    assert_same_rows(
        result_df.collect(), [(0, 4, 1, 0.75), (1, 2, 1, 0.375), *periods_without_exits]
    )
