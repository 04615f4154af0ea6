import random
from collections import Counter
from itertools import combinations

import pytest

from plantilla.llm import components, corpus, queries, tallies
from plantilla.llm.near_duplicates import (
    OrderMinHashConfig,
    SketchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    levenshtein,
    numbered,
    make_edge_case_rows,
    generate_words,
    split_terms,
)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def get_duplicate_classes(spark, texts: list[list[str]], **options) -> list[int]:
    docs = documents(spark, numbered([" ".join(words) for words in texts]))
    return [
        row.class_id
        for row in sorted(
            cluster_near_duplicates(docs, OrderMinHashConfig(**options)).collect()
        )
    ]


def brute_force_classes(texts: list[list[str]]) -> list[int]:
    classes = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(texts), 2):
        max_edits = max(len(a), len(b)) // 5
        if (
            classes[i] != classes[j]
            and (Counter(a) - Counter(b)).total() <= max_edits
            and levenshtein(a, b) <= max_edits
        ):
            low, high = sorted((classes[i], classes[j]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return classes


@pytest.mark.parametrize("links_in_a_task", [0, 1_000_000])
def test_classes_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, links_in_a_task
):
    monkeypatch.setattr(components, "_MAX_LINKS_IN_A_TASK", links_in_a_task)
    rng = random.Random(1)
    texts = [generate_words(rng, rng.randrange(40, 120)) for _ in range(40)]
    texts += [apply_random_edits(rng, words, 2) for words in texts[:15]] + [
        texts[20]
    ] * 30
    texts += [apply_random_edits(rng, texts[21], 1) for _ in range(60)]
    # A transitive chain: each text is a near-duplicate of the next, but the first and last do not overlap.
    chain_words = generate_words(rng, 220)
    texts += [chain_words[start : start + 100] for start in range(0, 120, 5)]
    # Texts that share a long passage but are not near-duplicates, and a text with its halves swapped.
    passage = generate_words(rng, 60)
    texts += [passage + generate_words(rng, 30) for _ in range(30)] + [
        texts[22][25:] + texts[22][:25]
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert sorted(Counter(expected).values())[-3:] == [24, 31, 61]
    assert get_duplicate_classes(spark, texts, tile_texts=5) == expected


def test_finds_duplicates_when_bucket_pivot_is_too_short_to_match(spark):
    # With one sketch, the two long texts collide only in a bucket whose shortest text is too short to match either.
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        prefix = generate_words(rng, 70)
        extended = prefix + generate_words(rng, 20)
        texts += [prefix, extended, extended + ["more"]]
    assert brute_force_classes(texts) == [
        index - (index % 3 == 2) for index in range(36)
    ]
    classes = get_duplicate_classes(spark, texts, sketches=(SketchConfig(1, 5),))
    assert (
        classes[0::3] == list(range(0, 36, 3))
        and sum(a == b for a, b in zip(classes[1::3], classes[2::3])) >= 11
    )


@pytest.mark.parametrize("tile_texts", [512, 8])
def test_finds_near_duplicates_among_texts_sharing_a_passage(spark, tile_texts):
    # Each pair shares no shingle outside the passage, and the passage-only text is the pivot of all their common buckets.
    rng = random.Random(3)
    passage, texts = generate_words(rng, 70), []
    for _ in range(20):
        suffix = generate_words(rng, 30)
        texts += [
            passage + suffix,
            passage + [word if pos % 5 else "other" for pos, word in enumerate(suffix)],
        ]
    texts.append(passage)
    expected = brute_force_classes(texts)
    assert expected == [index - index % 2 for index in range(41)]
    classes = get_duplicate_classes(spark, texts, tile_texts=tile_texts)
    assert (
        sum(a == b for a, b in zip(classes[0::2], classes[1::2])) == 20
        and classes == expected
    )


def test_recall_for_random_edits_at_threshold(spark):
    rng, texts = random.Random(4), []
    for _ in range(100):
        words, edit_positions = generate_words(rng, 200), set(
            rng.sample(range(200), 40)
        )
        texts += [
            words,
            [
                f"other{pos}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ],
        ]
    classes = get_duplicate_classes(spark, texts)
    assert classes[0::2] == list(range(0, 200, 2))
    assert sum(a == b for a, b in zip(classes[0::2], classes[1::2])) >= 95


def test_recall_for_evenly_spaced_edits_and_short_texts(spark):
    rng, texts = random.Random(5), []
    cases = [
        (200, lambda: range(2, 200, 5)),
        (200, lambda: range(3, 200, 6)),
        (5, lambda: [rng.randrange(5)]),
    ]
    cases += [
        (20, lambda: rng.sample(range(20), 4)),
        (10, lambda: rng.sample(range(10), 2)),
    ]
    for size, get_positions in cases:
        for _ in range(100):
            words, edit_positions = generate_words(rng, size), set(get_positions())
            texts += [
                words,
                [
                    f"other{len(texts)}" if pos in edit_positions else word
                    for pos, word in enumerate(words)
                ],
            ]
    classes = get_duplicate_classes(spark, texts)
    assert classes[0::2] == list(range(0, len(texts), 2))
    matched = [a == b for a, b in zip(classes[0::2], classes[1::2])]
    recalls = [
        sum(matched[start : start + 100]) for start in range(0, len(matched), 100)
    ]
    assert min(recalls) >= 90, recalls


def test_alignment_count_is_linear_for_overlapping_non_duplicates(spark):
    rng = random.Random(6)
    n_alignments = spark.sparkContext.accumulator(0)

    class AlignmentCountingConfig(OrderMinHashConfig):
        def are_linked(self, left, right):
            n_alignments.add(left.n_rows)
            return super().are_linked(left, right)

    passage = generate_words(rng, 140)
    docs = documents(
        spark,
        numbered([" ".join(passage + generate_words(rng, 60)) for _ in range(1_000)]),
    )
    assert (
        cluster_near_duplicates(docs, AlignmentCountingConfig())
        .where("is_duplicate")
        .isEmpty()
    )
    assert 0 < n_alignments.value < 20 * 1_000


def test_long_non_pivot_texts_match_across_length_bands(spark, monkeypatch):
    monkeypatch.setattr(tallies, "_MAX_LISTED", 100)
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_IDS", 0)
    rng, texts = random.Random(7), []
    for size in (500, 1_000):
        base = generate_words(rng, size * 7 // 10)
        suffix = generate_words(rng, size * 3 // 10)
        long_suffix = suffix + generate_words(rng, size // 8)
        # A text containing the reversed suffix looks like the best candidate but is a false positive.
        texts += [
            base,
            base + suffix,
            base + long_suffix,
            suffix[::-1] + base,
            base[:200] + long_suffix[::-1] + base[200:],
        ]
    assert get_duplicate_classes(spark, texts, tile_texts=4) == [
        0,
        1,
        1,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
    ]


def test_job_finds_all_brute_force_matches_for_every_twentieth_document(
    spark, medium_dir
):
    words = {
        row.doc_id: split_terms(row.text)
        for row in corpus.read_table(spark, medium_dir, "documents").collect()
    }
    classes = dict(
        queries.near_duplicates(spark, medium_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    term_counts = {doc_id: Counter(terms) for doc_id, terms in words.items()}
    n_matches = 0
    for a, b in ((a, b) for a in words if a % 20 == 0 for b in words if a != b):
        max_edits = max(len(words[a]), len(words[b])) // 5
        if (
            abs(len(words[a]) - len(words[b])) <= max_edits
            and (term_counts[a] - term_counts[b]).total() <= max_edits
        ):
            n_matches += classes[a] == classes[b]
            assert (
                classes[a] == classes[b] or levenshtein(words[a], words[b]) > max_edits
            )
    assert classes.keys() == words.keys() and n_matches


@pytest.mark.parametrize("replaced, linked", [(20, True), (21, False)])
def test_threshold_is_inclusive(spark, replaced, linked):
    words = [f"w{i}" for i in range(100)]
    assert get_duplicate_classes(
        spark, [words, words[:-replaced] + ["other"] * replaced]
    ) == [0, 0 if linked else 1]


def test_clusters_edge_case_rows_and_keeps_one_row_per_class(spark):
    rows = make_edge_case_rows()
    rows += [(1, "UNO!", "en", "web"), (2, "dos", "en", "web"), (3, "%%%", "en", "web")]
    rows += [(9_100, "Prefix. " + rows[5][1], "en", "web")]
    docs = documents(spark, rows)
    result = cluster_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in result) == sorted(
        {row[0] for row in rows} - {None}
    )
    assert {row.doc_id: row.class_id for row in result if row.is_duplicate} == {
        9_001: 9_000,
        9_003: 1,
        9_100: 9_005,
    }

    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_untouched(deduplicated_df, docs)
    expected = Counter({row.class_id: 1 for row in result} | {None: 2})
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected
    assert deduplicated_df.where("doc_id = 9011").first().text == min(
        row[1] for row in rows if row[0] == 9_011
    )


def test_connected_components_does_not_coalesce_small_graphs(spark):
    edges = spark.range(0, 12, numPartitions=4).selectExpr("id AS src", "id % 3 AS dst")
    plans = []
    classes = components.lowest_connected(
        edges, lambda df: plans.append(get_physical_plan(df)) or df
    )
    assert dict(classes.collect()) == {node: node % 3 for node in range(12)}
    assert plans and not any("Coalesce" in plan for plan in plans)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
