import random
from functools import cache

import pytest

from plantilla.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from plantilla.llm.queries import benchmark_contamination
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    numbered,
    make_edge_case_rows,
    generate_words,
    split_terms,
)


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    @cache
    def get_shingles(text: str | None, width: int) -> set:
        words = split_terms(text)
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    items_with_width = [
        (item_id, text, min(5, len(split_terms(text)))) for item_id, text in set(items)
    ]
    containment_scores = [
        (
            doc_id,
            item_id,
            len(get_shingles(item, width) & get_shingles(text, width))
            / len(get_shingles(item, width)),
        )
        for doc_id, text, *_ in rows
        for item_id, item, width in items_with_width
        if width
    ]
    return [pair for pair in containment_scores if pair[2] >= 0.5]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2_000])
def test_contamination_matches_brute_force_for_short_items_in_long_documents(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    items = [
        generate_words(rng, size)
        for size in (3, 4, 5, 6, 9, 14, 20, 21, 36, 37, 60, 150, 400)
    ] + [["ha", "ho"] * 40]
    texts = []
    for item in items * 6:
        excerpt = item[: max(5, round(len(item) * rng.choice([1, 1, 0.7, 0.55, 0.3])))]
        prefix, suffix = (
            generate_words(rng, rng.choice([0, 3, 2_000])) for _ in range(2)
        )
        texts.append(
            " ".join(prefix)
            + "\n"
            + ", ".join(excerpt).upper()
            + ". "
            + " ".join(suffix)
        )
    rows = numbered([*texts, " ".join(items[3] + items[7])]) + make_edge_case_rows()
    items = list(enumerate(map(" ".join, items)))
    items += [
        items[3],
        (50, None),
        (51, ""),
        (52, "again again"),
        (None, " ".join(rows[-11][1].split()[30_000:30_020])),
    ]
    expected = brute_force_contamination(rows, items)
    assert 40 < len(expected) < len(texts) and {
        (9_005, None, 1.0),
        (9_007, 52, 1.0),
        (1, 1, 1.0),
    } <= set(expected)
    config = ContainmentConfig(broadcast_bytes=broadcast_bytes)
    matches_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), config
    )
    assert_same_rows(matches_df.collect(), expected)
    assert "Exchange" not in get_physical_plan(matches_df)


def test_drops_only_contaminated_rows(spark):
    rows = make_edge_case_rows(100)
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, rows[9][1][:99]), (2, rows[11][1][:99])])
    )
    assert_same_rows(
        clean_df.select(*docs_df.columns[:4]).collect(),
        [row for row in rows if row[0] not in (None, 9_010)],
    )
    assert_columns_untouched(clean_df, docs_df)


def test_handles_empty_benchmark_and_empty_documents(spark):
    assert drop_contaminated(
        documents(spark, make_edge_case_rows(9)), make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows(9))
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
        ).count()
        == 0
    )


def test_job_assigns_matched_items_to_all_rows_with_same_doc_id(spark, tmp_path):
    item = "one two three four five six"
    rows = [
        (doc_id, text, "en", "web") for doc_id in (1, None) for text in (item, None)
    ] + [(2, "clean", None, None)]
    for name, docs, items in (
        ("odd", rows, [(7, item)]),
        ("no_items", rows, []),
        ("no_rows", [], [(7, item)]),
    ):
        documents(spark, docs).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        make_benchmark_df(spark, items).write.parquet(
            f"{tmp_path}/{name}/benchmark.parquet"
        )
        expected = [
            (row[0], *((True, 1.0, [7]) if items and row[0] != 2 else (False, 0.0, [])))
            for row in docs
        ]
        assert_same_rows(
            benchmark_contamination(spark, f"{tmp_path}/{name}").collect(), expected
        )


def test_job_flags_contaminated_sample_documents(spark, medium_dir):
    rows, items = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    result = benchmark_contamination(spark, medium_dir).collect()
    expected = brute_force_contamination(rows, items)
    assert len(result) == len(rows) and expected
    assert {(row.doc_id, item) for row in result for item in row.benchmark_items} == {
        pair[:2] for pair in expected
    }
    assert all(row.contaminated == bool(row.benchmark_items) for row in result)
