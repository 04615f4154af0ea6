"""Tests for the toxicity and quality classifiers. The "toxic" words here are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from plantilla.llm import quality_classifier, tallies
from plantilla.llm.corpus import stored_steps
from plantilla.llm.quality_classifier import NaiveBayesSvmConfig, fit_svm, score_quality
from plantilla.llm.queries import quality_scores, toxicity_scores
from plantilla.llm.toxicity import KnnConfig, score_toxicity
from plantilla.llm.training import sample_labelled_documents
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_words,
    sentence,
    split_terms,
    split_words,
)

TOXIC_WORDS = ("grumbo", "snarfle", "blerg", "wonk")
parametrize_classifiers = pytest.mark.parametrize(
    "classify", [score_toxicity, score_quality]
)


def make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, label int")


def make_toxicity_corpus(num_docs: int) -> tuple[list[tuple], list[tuple]]:
    """Return (rows, labels) where every fourth document is toxic and the first 75% are labelled."""
    rng, texts = random.Random(1), []
    for doc_id in range(num_docs):
        words = generate_words(rng, 60) + rng.choices(
            TOXIC_WORDS, k=rng.randint(1, 5) * (doc_id % 4 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))).capitalize() + "!")
    return numbered(texts), [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(num_docs * 3 // 4)
    ]


def unit_vectors(rows: list[tuple], base_emphasis: float) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors over the full vocabulary, scaling non-toxic terms by ``base_emphasis``."""
    term_counts = [Counter(split_terms(row[1])) for row in rows]
    vocabulary = sorted(set().union(*term_counts))
    counts = np.array(
        [[doc_counts[word] for word in vocabulary] for doc_counts in term_counts]
    )
    idf = 1 + np.log((len(rows) + 1) / ((counts > 0).sum(axis=0) + 1))
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    vectors *= np.where(np.isin(vocabulary, TOXIC_WORDS), 1, base_emphasis)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("base_emphasis, listed_words", [(0.01, 2_000_000), (1.0, 50)])
def test_evidence_matches_exact_knn_over_full_vocabulary(
    spark, as_on_a_cluster, monkeypatch, base_emphasis, listed_words
):
    monkeypatch.setattr(tallies, "_MAX_LISTED", listed_words)
    rows, labels = make_toxicity_corpus(400)
    config = KnnConfig(neighbours=5, block_size=4, base_emphasis=base_emphasis)
    vectors = unit_vectors(rows, base_emphasis)
    for row in score_toxicity(
        documents(spark, rows), make_labels_df(spark, labels), config
    ).collect():
        cosines, actual = vectors[: len(labels)] @ vectors[row.doc_id], [
            match.similarity for match in row.evidence
        ]
        assert actual == pytest.approx(sorted(cosines)[::-1][:5], abs=1e-6)
        assert actual == pytest.approx(
            [cosines[match.example] for match in row.evidence], abs=1e-6
        )
        assert all(match.label == (match.example % 4 == 0) for match in row.evidence)
        assert base_emphasis == 1 or (
            row.score > 0.9 if row.doc_id % 4 == 0 else row.score < 0.1
        )


def test_duplicate_matches_toxic_example_without_toxic_words_and_ties_break_by_lowest_id(
    spark,
):
    rows, labels = make_toxicity_corpus(200)
    implicit_toxic_text = sentence(random.Random(7), 60)
    rows += numbered(
        [implicit_toxic_text, implicit_toxic_text, "uno dos", "Uno, dos", "UNO DOS!"],
        first_id=500,
    )
    labels += [(500, 1), (504, 0), (503, 0)]
    result = {
        row.doc_id: row
        for row in score_toxicity(
            documents(spark, rows), make_labels_df(spark, labels)
        ).collect()
    }
    assert (
        tuple(result[501].evidence[0]) == (500, pytest.approx(1), 1)
        and result[501].score > 0.5
    )
    assert [match.example for match in result[502].evidence] == [503, 504]


def test_toxicity_scores_preserve_base_rate_under_class_balanced_sampling(spark):
    rng = random.Random(8)
    rows = numbered([sentence(rng, 10) for _ in range(2_000)])
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(2_000)]
    )
    result = score_toxicity(
        documents(spark, rows), labels_df, KnnConfig(max_examples=300)
    ).collect()
    examples = {
        (match.example, match.label) for row in result for match in row.evidence
    }
    assert Counter(label for _, label in examples) == {0: 150, 1: 150}
    assert np.median([row.score for row in result]) == pytest.approx(0.1, abs=0.02)


def test_toxicity_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(2)
    rows = numbered(
        [sentence(rng, 10) + " grumbo" * (doc_id % 5 == 0) for doc_id in range(2_000)]
    )
    labels = [
        (doc_id, int(rng.random() < (0.7 if doc_id % 5 == 0 else 0.02)))
        for doc_id in range(2_000)
    ]
    result_df = score_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    means = dict(result_df.groupBy(col("doc_id") % 5 == 0).agg(avg("score")).collect())
    assert means == pytest.approx({True: 0.7, False: 0.02}, abs=0.05)


def test_toxicity_scores_reflect_word_with_tenfold_odds_ratio(spark):
    rng = random.Random(4)
    rows = numbered(
        [sentence(rng, 10) + " blerg" * (doc_id % 5 == 0) for doc_id in range(2_000)]
    )
    labels = [
        (doc_id, int(rng.random() < (0.5 if doc_id % 5 == 0 else 0.09)))
        for doc_id in range(2_000)
    ]
    result_df = score_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    means = dict(result_df.groupBy(col("doc_id") % 5 == 0).agg(avg("score")).collect())
    assert means == pytest.approx({True: 0.5, False: 0.09}, abs=0.05)


def test_coordinate_descent_minimises_hinge_loss_on_log_count_ratios():
    rng = np.random.default_rng(0)
    features = rng.random((200, 16)) < 0.3
    labels = (features[:, :3].sum(axis=1) + rng.normal(0, 0.5, 200) > 1).astype(int)
    model = fit_svm(
        [np.flatnonzero(row) for row in features],
        labels,
        NaiveBayesSvmConfig(hash_bits=4),
    )
    pos_counts, neg_counts = (
        1 + features[labels == label].sum(axis=0) for label in (1, 0)
    )
    assert model.ratios == pytest.approx(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())),
        abs=1e-5,
    )

    scaled = features * model.ratios
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
    signed = np.column_stack((scaled, np.ones(200))) * (2 * labels - 1)[:, None]

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + np.maximum(0, 1 - signed @ weights).sum()

    weights = np.zeros(17)
    for step in range(1, 20_000):
        weights -= (weights - signed[signed @ weights < 1].sum(axis=0)) / step
    assert objective(np.append(model.weights, model.bias)) < 1.02 * objective(weights)


def plain_ngrams(text: str) -> set:
    def char_class(byte: int) -> str:
        character = chr(byte)
        return (
            "a"
            if byte > 127 or character.islower()
            else "A" if character.isupper() else character
        )

    words = split_words(text)
    counts = Counter()
    shapes = []
    for i, word in enumerate(words):
        trigram = tuple(words[max(i - 2, 0) : i + 1])
        raw = word.encode()
        shapes.append(
            (
                counts[trigram].bit_length(),
                char_class(raw[0]),
                char_class(raw[:2][-1]),
                char_class(raw[-1]),
            )
        )
        counts[trigram] += 1
    ngram_specs = [(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
    return {
        ngram
        for items, n in ngram_specs
        for ngram in zip(*(items[shift:] for shift in range(n)))
    }


def test_quality_margins_match_end_to_end_reference(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_TOLERANCE", 1e-3)
    rng = random.Random(5)
    formatters = [
        " | ".join,
        lambda words: " ".join(words[:3] * 5).upper(),
        *[" ".join] * 3,
    ]
    texts = [formatters[n % 5](generate_words(rng, 15)) for n in range(80)]
    labels = np.array([int((n % 5 > 1) != (n % 17 == 0)) for n in range(60)])
    ngrams = list(map(plain_ngrams, texts))
    features = np.array(
        [
            [ngram in doc_ngrams for doc_ngrams in ngrams]
            for ngram in set().union(*ngrams[:60])
        ]
    ).T
    pos_counts, neg_counts = (
        1 + features[:60][labels == label].sum(axis=0) for label in (1, 0)
    )
    scaled = features * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    design_matrix = np.column_stack(
        (scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(80))
    )
    signed = design_matrix[:60] * (2 * labels - 1)[:, None]
    duals = np.zeros(60)
    gram_matrix = signed @ signed.T
    for _ in range(20_000):
        duals = np.clip(duals - (gram_matrix @ duals - 1) / 120, 0, 1)

    docs_df = documents(spark, numbered(texts))
    labels_df = make_labels_df(spark, list(enumerate(labels.tolist())))
    margins = [
        row.margin
        for row in sorted(
            score_quality(
                docs_df, labels_df, NaiveBayesSvmConfig(hash_bits=23)
            ).collect()
        )
    ]
    assert margins == pytest.approx(design_matrix @ (duals @ signed), abs=0.02)


def test_quality_classifier_detects_low_quality_text_with_unseen_words(spark):
    rng = random.Random(3)
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:9] * 9),
    ]
    texts = [
        (corruptions[n % 3] if n % 4 == 0 else " ".join)(
            [f"{word}q{n}z" for word in generate_words(rng, 70)]
        )
        for n in range(320)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(240)])
    result = (
        score_quality(documents(spark, numbered(texts)), labels_df)
        .where("doc_id >= 240")
        .collect()
    )
    assert all(row.score > 0.8 if row.doc_id % 4 else row.score < 0.2 for row in result)


@parametrize_classifiers
def test_edge_case_scores_depend_only_on_text(spark, classify):
    rows, labels = make_toxicity_corpus(120)
    rows += make_edge_case_rows() + [(7_000, rows[0][1], "xx", "other")]
    labels += [
        (9_000, 1),
        (9_005, 0),
        (9_010, 0),
        (9_010, 1),
        (9_011, 0),
        (None, 1),
        (9_003, None),
        (9_004, 7),
        (555, 1),
    ]
    docs_df = documents(spark, rows)
    labels = make_labels_df(spark, labels)
    result = classify(docs_df, labels).select("doc_id", "score").collect()
    scores = dict(result)
    assert len(result) == len(rows) and all(0 <= score <= 1 for _, score in result)
    assert scores[7_000] == scores[0] and scores[9_000] == scores[9_001]
    repartitioned_result = (
        classify(docs_df.repartition(5), labels).select("doc_id", "score").collect()
    )
    assert Counter(repartitioned_result) == Counter(result)


@parametrize_classifiers
def test_handles_empty_documents_empty_labels_and_single_class(spark, classify):
    docs_df = documents(spark, numbered(["a b", "c d", "e f", None]))
    assert classify(documents(spark, []), make_labels_df(spark, [(1, 1)])).count() == 0
    assert [
        row.score for row in classify(docs_df, make_labels_df(spark, [])).collect()
    ] == pytest.approx([0.5] * 4)
    assert [
        row.score
        for row in classify(docs_df, make_labels_df(spark, [(0, 1), (1, 1)])).collect()
    ] == pytest.approx([0.75] * 4)


def test_sample_respects_row_and_size_limits(spark):
    docs_df = documents(
        spark, numbered([f"{doc_id:010}" for doc_id in range(50)] + ["x" * 999])
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(51)])
    with stored_steps(spark, "test") as materialize:
        sizes = [
            sample_labelled_documents(docs_df, labels_df, *limits, materialize).count()
            for limits in ((99, 9_999), (7, 9_999), (99, 125))
        ]
    assert sizes == [51, 7, 12]


@pytest.mark.parametrize(
    "job, label, least",
    [(toxicity_scores, "toxic", 0.96), (quality_scores, "quality", 0.98)],
)
def test_held_out_accuracy_on_sample_tables(spark, large_dir, job, label, least):
    held_out = (
        job(spark, large_dir)
        .where("held_out")
        .join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row[label] for row in held_out]) > least
    assert math.isclose(
        np.mean([row.score for row in held_out]),
        np.mean([row[label] for row in held_out]),
        abs_tol=0.03,
    )
