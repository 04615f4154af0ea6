"""Tests for collocation mining against brute-force phrase counting in pure Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from plantilla.llm import collocations, sieve
from plantilla.llm.collocations import CollocationConfig, mine_collocations
from plantilla.llm.prefix_free import build_parse_dictionary
from plantilla.llm.queries import TOP_COLLOCATIONS_SQL, top_collocations
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    query_documents,
    numbered,
    make_edge_case_rows,
    sentence,
)


def brute_force_collocations(
    rows: list[tuple], config: CollocationConfig
) -> list[tuple]:
    counts_by_lang, result = defaultdict(Counter), []
    for _, text, lang, _ in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[shift:] for shift in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        n_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        frequent = [
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= config.min_count
        ]
        candidates = {words: b" %s " % b" ".join(words) for words in frequent}
        for words, padded in candidates.items():
            superphrases = [
                other
                for other, other_padded in candidates.items()
                if other != words and padded in other_padded
            ]
            if all(
                100 * counts[other] < config.absorbed_percent * counts[words]
                for other in superphrases
            ):
                splits = [
                    (k, counts[words[:k]], counts[words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, left, right = min(
                    (1000 * counts[words] * n_words // (split[1] * split[2]), *split)
                    for split in splits
                )
                scored.append((-score, -counts[words], padded[1:-1], left, right))
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            result.append(
                (lang, rank, phrase.decode(), -count, left, right, n_words, -score)
            )
    return result


def make_phrase_rows() -> list[tuple]:
    rng = random.Random(5)
    tokens = [
        *"abCÉé😀\uffee",
        "New York",
        "as well as",
        "x\x00",
        "\t",
        ",",
        ". ",
        "\n",
        "\x0b",
        "?!",
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 90))) for _ in range(150)]
    mixed_lang_rows = (
        numbered(texts[:80] + texts[:10])
        + numbered(texts[80:110], None)
        + numbered(texts[110:], "und")
    )
    return (
        mixed_lang_rows
        + numbered(["one two three four five six"] * 9, "")
        + make_edge_case_rows(20_000)
    )


@pytest.mark.parametrize(
    "search",
    [
        CollocationConfig(min_count=6, chunk_words=3),
        CollocationConfig(
            max_words=3, min_count=4, absorbed_percent=40, top=25, chunk_words=1
        ),
    ],
)
def test_collocations_match_brute_force(spark, as_on_a_cluster, search):
    rows = make_phrase_rows()
    assert_same_rows(
        mine_collocations(documents(spark, rows), search).collect(),
        brute_force_collocations(rows, search),
    )


def test_saturated_sieves_and_partitioned_ranking_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_MAX_CELLS", 1)
    monkeypatch.setattr(collocations, "_RANKED_PER_TASK", 10)
    rows = make_phrase_rows()
    config = CollocationConfig(min_count=6, top=7)
    assert_same_rows(
        mine_collocations(documents(spark, rows), config).collect(),
        brute_force_collocations(rows, config),
    )


def test_parse_dictionary_deduplicates_shared_passage_and_counts_each_word_once(spark):
    rng = random.Random(1)
    passage = sentence(rng, 2_000)
    docs_df = documents(
        spark, numbered([f"{sentence(rng, n)} {passage}" for n in range(1, 51)])
    )
    dictionary = build_parse_dictionary(docs_df, 4, 16).collect()
    assert sum(row.owned * row.frequency for row in dictionary) == 50 * 2_000 + sum(
        range(51)
    )
    assert sum(row.owned for row in dictionary) < 4 * 2_000


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 10**14 + 3
    n_words = 10**15 + 11
    schema = "lang string, phrase string, count long"
    candidate = ("en", "x y", count, ["x", "y"], n_words)
    candidates_df = spark.createDataFrame(
        [candidate], f"{schema}, words array<string>, n_words long"
    )
    counts_df = spark.createDataFrame([("en", "x", left), ("en", "y", right)], schema)
    assert collocations._score_candidates(
        candidates_df, counts_df, lambda df: df
    ).first().score == 1000 * count * n_words // (left * right)


@pytest.mark.parametrize("texts", [[], [None, "", "..."]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert mine_collocations(documents(spark, numbered(texts))).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = top_collocations(spark, medium_dir)
    expected = query_documents(medium_dir, TOP_COLLOCATIONS_SQL)
    assert (
        result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        and expected
    )
    assert_same_rows(result_df.collect(), expected)
