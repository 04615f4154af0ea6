"""Compare estimates with exact results, on data that exceeds the sketches' capacity and on edge-case rows."""

from bisect import bisect_left, bisect_right

import pytest

from plantilla.plans import estimates
from plantilla.plans.cleansed import bookings
from plantilla.sources.tables import Tables
from plantilla.specifications import expand_sql
from tests.helpers import query, collect_sorted


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True, params=[1_000, 1])
def tasks_per_merge(request, monkeypatch) -> None:
    monkeypatch.setattr(estimates, "_TASKS_PER_MERGE", request.param)


def run_exact_query(data_dir: str, dependencies: str, sql: str) -> list[tuple]:
    return query(data_dir, expand_sql(f"-- uses: {dependencies}\n{sql}"))[1]


def close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_headcounts(spark, data_dir):
    labels = {"proyecto": "proyecto", "rol": "rol", "total": "NULL::VARCHAR"}
    sql = " UNION ALL ".join(
        f"SELECT '{name}', {label}, count(*), count(DISTINCT email) FROM bookings GROUP BY 2"
        for name, label in labels.items()
    )
    expected = {row[:3]: row[3] for row in run_exact_query(data_dir, "bookings", sql)}
    result = {
        row[:3]: row[3]
        for row in collect_sorted(estimates.approx_project_headcount(spark, data_dir))
    }
    assert result.keys() == expected.keys()
    assert all(
        close(result[group], headcount, headcount)
        for group, headcount in expected.items()
    )


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark, large_dir):
    bookings_df = bookings(Tables(spark, large_dir).assignments)
    baseline, with_duplicates = (
        estimates.estimate_headcounts(df)
        for df in (
            bookings_df.coalesce(1),
            bookings_df.union(bookings_df).repartition(7),
        )
    )
    assert collect_sorted(baseline.drop("n_bookings")) == collect_sorted(
        with_duplicates.drop("n_bookings")
    )


def test_salary_percentiles(spark, data_dir):
    salaries = dict(
        run_exact_query(
            data_dir,
            "staff",
            "SELECT puesto, list(sueldo ORDER BY sueldo) FROM staff GROUP BY puesto",
        )
    )
    result = estimates.approx_salary_percentiles(spark, data_dir).collect()
    assert len(result) == len(salaries)
    for title, n, *values in result:
        assert (
            n == len(salaries[title])
            and values == sorted(values)
            and set(values) <= set(salaries[title])
        )
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), values):
            assert bisect_left(salaries[title], value) <= (quantile + 0.01) * n + 1
            assert bisect_right(salaries[title], value) >= (quantile - 0.01) * n - 1


def test_source_overlap(spark, data_dir):
    sql = "SELECT source_table, list(DISTINCT email) FROM judged_rows WHERE FILLED(email) GROUP BY 1"
    emails = {
        name: set(source_emails)
        for name, source_emails in run_exact_query(data_dir, "judged_rows", sql)
    }
    result = estimates.approx_source_overlap(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == 3
    for name_a, name_b, size_a, size_b, union_size, intersection_size in result:
        a, b = emails[name_a], emails[name_b]
        assert name_a < name_b and 0 <= intersection_size <= min(size_a, size_b)
        assert close(size_a, len(a), len(a)) and close(size_b, len(b), len(b))
        assert close(union_size, len(a | b), len(a | b)) and close(
            intersection_size, len(a & b), len(a | b)
        )


def test_frequent_keys(spark, data_dir):
    sql = """SELECT source_table, email, count(*), sum(count(*)) OVER (PARTITION BY source_table)
        FROM judged_rows GROUP BY 1, 2"""
    expected = {
        (table, email): (n, total)
        for table, email, n, total in run_exact_query(data_dir, "judged_rows", sql)
    }
    result = estimates.approx_frequent_keys(spark, data_dir).collect()
    assert {key for key, (n, total) in expected.items() if n >= 0.005 * total} <= {
        row[:2] for row in result
    }
    for table, email, estimate, source_rows in result:
        n, total = expected[table, email]
        assert (
            source_rows == total
            and n >= 0.0025 * total
            and abs(estimate - n) <= 0.0025 * total
        )


def test_empty_sources_have_no_headcounts_or_overlap(spark, empty_dir):
    assert estimates.approx_project_headcount(spark, empty_dir).isEmpty()
    assert [
        row[2:]
        for row in collect_sorted(estimates.approx_source_overlap(spark, empty_dir))
    ] == [(0, 0, 0, 0)] * 3
