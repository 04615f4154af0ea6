import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from plantilla.llm import corpus, mixing
from plantilla.llm.mixing import cycled_weights, mix_sources, named_weights, plan_mix
from plantilla.llm.queries import source_mix
from tests.helpers import get_physical_plan, collect_sorted
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    split_words,
)


def make_source_documents(
    source_counts: dict[str | None, int], seed: int = 0
) -> list[tuple]:
    rng = random.Random(seed)
    names = [
        name for name, n_documents in source_counts.items() for _ in range(n_documents)
    ]
    return [
        (doc_id, "w " * rng.randrange(1, 40), "en", name)
        for doc_id, name in enumerate(names)
    ]


def test_targets_follow_weights_and_redistribute_excess_from_capped_sources(spark):
    # In code point order the sources are B, a, é and null, with weights 1, 2, 3 and 1. Of the 1000-word budget,
    # é is capped at 30, then a is capped at 450, and the remainder is split between the other two.
    word_counts = {"B": 800, "a": 150, "é": 10, None: 40}
    rows = [
        (index, "w " * size, "en", name)
        for index, (name, size) in enumerate(word_counts.items())
    ]
    plan = plan_mix(documents(spark, rows), cycled_weights(1, 2, 3))
    # The null source is also capped, at 120, which leaves 400 for B.
    assert [row.target for row in sorted(plan.collect())] == pytest.approx(
        [400, 450, 30, 120]
    )
    assert [row.copies for row in sorted(plan.collect())] == [1, 3, 3, 3]


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_thresholds_match_hash_order_and_smaller_mixes_are_subsets(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(mixing, "_BITS_PER_LEVEL", 5)
    rows = make_source_documents(
        {"hot": 2_000, "small": 300, None: 500, "unwanted": 50}
    )
    docs = documents(spark, rows)
    weights = named_weights({"hot": 1, "small": 1, None: 0.5})
    plan = plan_mix(docs, weights, budgets=(0.1, 0.5, 1.0), seed=7).collect()
    hash_by_id = dict(
        docs.select(
            "doc_id", shiftrightunsigned(xxhash64(lit(7), "doc_id"), 4)
        ).collect()
    )

    groups = defaultdict(list)
    for row in sorted(plan, key=lambda row: hash_by_id[row.doc_id]):
        groups[rows[row.doc_id][3], row.budget].append(row)
    assert len(plan) == 3 * len(rows) and len(groups) == 12
    for group_rows in groups.values():
        epochs, remainder = divmod(group_rows[0].target, group_rows[0].source_size)
        for row in group_rows:
            assert (
                row.copies == epochs + (remainder >= row.size / 2)
                and row.taken == row.copies * row.size
            )
            remainder -= row.size
        assert abs(sum(row.taken for row in group_rows) - group_rows[0].target) <= 20
    for source in ("hot", "small", None):
        copies_by_budget = [
            [row.copies for row in groups[source, budget]] for budget in (0.1, 0.5, 1.0)
        ]
        assert all(a <= b <= c <= 3 for a, b, c in zip(*copies_by_budget))
    assert not any(row.copies for row in groups["unwanted", 1.0])


def test_mix_follows_partition_independent_plan_without_sort_or_shuffle(spark):
    rows = make_source_documents({"a": 300, "b": 30}) + make_edge_case_rows(200)
    docs = documents(spark, rows)
    weights = cycled_weights(1, 2, 3)
    plan = plan_mix(docs, weights)
    assert sorted(row.size for row in plan.collect()) == sorted(
        len(split_words(row[1])) for row in rows
    )
    assert collect_sorted(plan_mix(docs.repartition(7), weights)) == collect_sorted(
        plan
    )

    mixed_df = mix_sources(docs, weights)
    expected = Counter()
    for row in plan.collect():
        expected[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixed_df.collect()) == +expected
    assert_columns_untouched(mixed_df, docs)
    assert "Sort" not in get_physical_plan(
        mixed_df
    ) and "hashpartitioning" not in get_physical_plan(mixed_df)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), cycled_weights(1)).count() == 0
    (row,) = plan_mix(
        documents(spark, [(1, None, None, None)]), cycled_weights(1)
    ).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0.0, 0)
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, make_source_documents({"a": 1})), cycled_weights(-1))


def test_job_meets_source_targets_without_truncating_long_text(spark, tmp_path):
    rows = make_source_documents({"a": 3_000, "b": 3_000}) + make_edge_case_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    plan = source_mix(spark, str(tmp_path)).collect()
    sampled_word_counts = Counter()
    assert Counter(row[:2] for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        sampled_word_counts[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        sum(row.size for row in plan)
    )
    for (source_size, target), n_words in sampled_word_counts.items():
        assert abs(n_words - target) <= max(
            row.size for row in plan if row.source_size == source_size
        )
