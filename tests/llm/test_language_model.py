import math
import random
from collections import Counter
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from plantilla.llm.corpus import resolve_tokenizer_path
from plantilla.llm.language_model import PieceModel, score_likelihood
from plantilla.llm.queries import PIECE_VOCABULARY, lattice_likelihood
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    is_in_hash_bucket,
    numbered,
    make_edge_case_rows,
    sentence,
    split_words,
)

HOLDOUT_FILTER = "crc32(cast(doc_id AS string)) % 5 = 1"


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))


def tokens(text: str | None) -> list[str | None]:
    return [
        *split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        ),
        None,
    ]


def expected_rows(rows: list[tuple], model: PieceModel) -> list[tuple]:
    scores = dict(zip(model.pieces, model.scores))
    max_piece_length = max(map(len, model.pieces))

    @cache
    def marginal_log_likelihood(word: str | None) -> float:
        if word is None:
            return model.scores[-1]
        encoded, log_probs = f" {word}".encode(), [0.0]
        for end in range(1, len(encoded) + 1):
            starts = [
                start
                for start in range(max(0, end - max_piece_length), end)
                if encoded[start:end] in scores
            ]
            log_probs.append(
                np.logaddexp.reduce(
                    [log_probs[start] + scores[encoded[start:end]] for start in starts]
                )
            )
        return log_probs[-1]

    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if not is_in_hash_bucket(doc_id, 1)
        for token in tokens(text)
    )
    total, result = counts.total(), []
    for doc_id, text, *_ in rows:
        doc_tokens = tokens(text)
        baseline = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        score = float(sum(map(marginal_log_likelihood, doc_tokens))) / math.log(10)
        result.append(
            (
                doc_id,
                is_in_hash_bucket(doc_id, 1),
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                baseline,
                score,
            )
        )
    return result


@pytest.mark.parametrize("common_words", [0, 40, 100_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, as_on_a_cluster, model, common_words
):
    rng = random.Random(1)
    rows = numbered(
        [sentence(rng, 30).title() + " ÉL Él" for _ in range(40)]
    ) + make_edge_case_rows(5_000)
    result_df = score_likelihood(
        documents(spark, rows),
        model,
        expr(HOLDOUT_FILTER),
        em_steps=0,
        common_words=common_words,
    )
    assert_same_rows(result_df.drop("perplexity").collect(), expected_rows(rows, model))


def test_training_improves_held_out_scores_without_leakage(spark, model):
    rng = random.Random(2)
    rows = numbered([sentence(rng, 80) for _ in range(100)])

    def compute_scores(rows: list[tuple], em_steps: int) -> dict[int, float]:
        result_df = score_likelihood(
            documents(spark, rows), model, expr(HOLDOUT_FILTER), em_steps=em_steps
        )
        return dict(result_df.select("doc_id", "score").collect())

    untrained = compute_scores(rows, 0)
    trained = compute_scores(rows, 2)
    held_out = [doc_id for doc_id in trained if is_in_hash_bucket(doc_id, 1)]
    assert all(0.8 * untrained[doc_id] < trained[doc_id] < 0 for doc_id in held_out)
    altered = compute_scores(
        [
            (row[0], "zzz qqq " * 99, *row[2:]) if row[0] in held_out else row
            for row in rows
        ],
        2,
    )
    assert all(
        altered[doc_id] == pytest.approx(score)
        for doc_id, score in trained.items()
        if doc_id not in held_out
    )


def test_piece_probabilities_sum_to_one_and_vocabulary_covers_all_bytes(model):
    assert np.exp(model.scores).sum() == pytest.approx(1)
    assert {bytes([byte]) for byte in range(256)} | {b" the"} <= set(model.pieces)


def test_falls_back_to_vocabulary_scores_without_training_documents(spark, model):
    assert score_likelihood(documents(spark, []), model, lit(False)).count() == 0
    (row,) = score_likelihood(
        documents(spark, [(1, None, None, None)]), model, lit(True)
    ).collect()
    assert row[:6] == (1, True, 1, 0, 0, 0.0) and row.score == pytest.approx(
        model.scores[-1] / math.log(10)
    )


def test_job_scores_every_sample_document(spark, small_dir, model):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    result_df = lattice_likelihood(spark, small_dir).drop("score", "perplexity")
    assert_same_rows(
        result_df.collect(), [row[:-1] for row in expected_rows(rows, model)]
    )
