"""Tests for retention and headcount, on cases small enough to verify by hand."""

from datetime import date

import pytest

from plantilla.plans.history import joiner_retention, monthly_headcount
from tests.datasets import change, write_tables
from tests.helpers import collect_sorted


def test_recent_joiners_do_not_inflate_retention_and_every_period_has_a_row(
    spark, tmp_path
):
    feed = [
        change(1, "alta", "2025-01-01", "a@x"),
        change(2, "alta", "2025-01-01", "b@x"),
    ]
    feed += [change(3, "baja", "2025-01-21", "b@x")]
    feed += [change(10 + i, "alta", "2025-12-30", f"{i}@x") for i in range(98)]
    curve = sorted(
        joiner_retention(
            spark, write_tables(tmp_path, empleados_cambios=feed)
        ).collect()
    )
    assert [row[1:4] for row in curve] == [
        (0, 100, 1),
        *((period, 1, 0) for period in range(1, 13)),
    ]
    assert [row.retained for row in curve] == pytest.approx([0.5] * 13)


def test_months_without_changes_have_a_headcount(spark, tmp_path):
    feed = [
        change(1, "alta", "2025-01-15", "a@x"),
        change(2, "alta", "2025-04-30", "b@x"),
    ]
    result = monthly_headcount(spark, write_tables(tmp_path, empleados_cambios=feed))
    expected = [
        (date(2025, month, 1), count)
        for month, count in ((1, 1), (2, 1), (3, 1), (4, 2))
    ]
    assert collect_sorted(result.select("month_start", "n_employees")) == expected
