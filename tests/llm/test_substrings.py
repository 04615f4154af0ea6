import random
from collections import Counter
from itertools import groupby

import duckdb
import numpy as np
import pytest

from plantilla.llm import substrings
from plantilla.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from plantilla.llm.substrings import remove_repeated_passages
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_words,
    split_words,
)


def brute_force_duplicate_spans(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for row in rows for ngram in get_ngrams(split_words(row[1])))
    result = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        removed = {
            start + n
            for start, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for n in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                cleaned_text,
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.spans))) for row in result],
        brute_force_duplicate_spans(rows, window),
    )


@pytest.mark.parametrize("bucket_windows", [100_000, 20])
def test_passage_removal_is_exact_with_and_without_bucket_splitting(
    spark, as_on_a_cluster, bucket_windows
):
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    exact = generate_words(rng, 35)
    short = generate_words(rng, 34)
    texts = [
        generate_words(rng, rng.randrange(20))
        + passage[rng.randrange(20) :]
        + generate_words(rng, 9)
        for _ in range(50)
    ]
    texts += [
        ["a", *exact, "b"],
        ["c", *exact],
        ["d", *short, "e"],
        ["f", *short, "g"],
        short,
        short,
    ]
    # A passage repeated within one document, and a copy that differs only in the case of one word.
    repeated = generate_words(rng, 40)
    cased = generate_words(rng, 40)
    texts += [
        repeated + ["between"] + repeated,
        cased,
        [*cased[:20], cased[20].upper(), *cased[21:]],
        ["x"] * 35,
        ["y"] * 36,
    ]
    rows = (
        numbered([rng.choice([" ", "\n", " \t"]).join(words) for words in texts])
        + make_edge_case_rows()
    )
    assert_matches_brute_force(spark, rows, 35, bucket_windows=bucket_windows)


@pytest.mark.parametrize("window", [1, 9])
def test_handles_minimiser_ties_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = numbered(
        [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(25)]
    )
    assert_matches_brute_force(spark, rows, window, bucket_windows=8)


def test_distinguishes_windows_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(substrings, "scramble", lambda values: values * np.uint64(0))
    _, window_ids, counts = substrings._distinct_windows(
        np.array([1, 2, 1, 2, 3]), np.arange(4), 2
    )
    assert counts[window_ids].tolist() == [2, 1, 2, 1]


def test_handles_empty_input_and_null_text(spark):
    assert_matches_brute_force(spark, [], 35)
    assert_matches_brute_force(spark, [(1, None, None, None)], 35)


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.execute(REPEATED_PASSAGES_SQL).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(repeated_passages(spark, small_dir).collect(), expected)
