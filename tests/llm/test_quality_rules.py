import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from plantilla.llm.corpus import make_lookup_join, stored_steps
from plantilla.llm.covariance import fit_robust_covariance, squared_mahalanobis_distance
from plantilla.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from plantilla.llm.queries import quality_verdicts
from tests.helpers import assert_same_rows, collect_sorted
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    numbered,
    make_edge_case_rows,
    generate_words,
    sentence,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_python_reference_on_edge_cases(spark, as_on_a_cluster):
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(words)
        for words in (
            vocab[:49],
            vocab[:50],
            vocab[:75] + vocab[:25],
            vocab[:73] + vocab[:26],
        )
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "ab ", "|\n", "\n", "😀\t"], k=rng.randrange(90))
        )
        for _ in range(40)
    ]
    rows = numbered(texts) + make_edge_case_rows()
    result = evaluate_quality(documents(spark, rows))
    assert_same_rows(
        result.select(*BASE_COLUMNS).collect(),
        [expected_base_metrics(*row[:2]) for row in rows],
    )
    assert [
        row.base_failed
        for row in sorted(result.where("doc_id BETWEEN 0 AND 3").collect())
    ] == [True, False, False, True]
    assert (
        result.where(
            "kept IS NULL OR base_failed AND kept OR base_failed <> (distance IS NULL)"
        ).count()
        == 0
    )


def test_robust_covariance_ignores_20_percent_outliers_and_gives_mahalanobis_distances(
    spark,
):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.3], [0.0, 0.3, 2.0]])
    # The outliers are within the normal range of each coordinate and only violate the correlation.
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0, 0], true_cov, 3_200),
            rng.normal([2, -2, 0], 0.1, (800, 3)),
        ]
    )
    samples_by_cohort = {"a": samples.round(3), "b": (samples[::4] + 50).round(3)}
    rows = [
        (name, *point)
        for name, points in samples_by_cohort.items()
        for point in points.tolist()
    ]
    points = spark.createDataFrame(
        rows, "cohort string, x0 double, x1 double, x2 double"
    )
    lookup_join = make_lookup_join(4, ["cohort"], [])
    with stored_steps(spark, "test") as materialize:
        estimates = fit_robust_covariance(
            points, [0.01] * 3, 0.75, lookup_join, materialize
        )
        fitted = {row.cohort: row for row in estimates.collect()}
        joined_df = lookup_join(points.where("cohort = 'a'"), estimates)
        distances = joined_df.select(
            "x0", "x1", "x2", squared_mahalanobis_distance(3)
        ).collect()

    centre = np.array([fitted["a"][f"m{i}"] for i in range(3)])
    cholesky = np.array(
        [
            [fitted["a"][f"l{j}_{i}"] if j <= i else 0 for j in range(3)]
            for i in range(3)
        ]
    )
    assert centre == pytest.approx([0, 0, 0], abs=0.1) and fitted[
        "b"
    ].m1 == pytest.approx(50, abs=0.2)
    fitted_cov = cholesky @ cholesky.T
    assert fitted_cov / fitted_cov[0, 0] == pytest.approx(true_cov, abs=0.2)
    deltas = np.array([row[:3] for row in distances]) - centre
    assert [row[3] for row in distances] == pytest.approx(
        ((deltas @ np.linalg.inv(fitted_cov)) * deltas).sum(axis=1)
    )


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(2)

    def make_table_text() -> str:
        return " | ".join(generate_words(rng, 90))

    # Tables are outliers in a prose source, but typical in a source that consists of tables.
    rows = numbered(
        [sentence(rng, 120) for _ in range(80)]
        + [make_table_text() for _ in range(15)]
        + [sentence(rng, 99).upper()]
    )
    rows += numbered(
        [make_table_text() for _ in range(60)] + [sentence(rng, 120)],
        source=None,
        first_id=100,
    )
    rows += numbered([sentence(rng, 120) for _ in range(9)], lang="rare", first_id=200)
    rows += numbered(
        [sentence(rng, 120), make_table_text()],
        lang="rare",
        source="tiny",
        first_id=300,
    )
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(80),
        *range(100, 160),
        *range(200, 209),
        300,
    ]
    assert_columns_untouched(filtered_df, docs)
    assert_same_rows(
        evaluate_quality(docs.repartition(5)).collect(),
        evaluate_quality(docs).collect(),
    )


def test_rare_language_is_evaluated_independently_regardless_of_size(spark):
    rng, rows = random.Random(5), []
    for source in range(12):
        rows += numbered(
            [sentence(rng, 100) for _ in range(20)],
            source=f"s{source}",
            first_id=20 * source,
        )
    long_word_texts = [
        " ".join(word * 3 for word in generate_words(rng, 100)) for _ in range(30)
    ]
    for size in (1, 5, 29, 30):
        rows += numbered(long_word_texts[:size], lang=f"l{size}", first_id=1_000 * size)
    assert evaluate_quality(documents(spark, rows)).where("NOT kept").collect() == []


def reference_robust_estimate(
    points: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a robust centre and covariance with concentration steps (C-steps) from the mean and the median.

    The consistency factors correct for trimming in five dimensions.
    """
    candidates = []
    for centre, cov in (
        (points.mean(axis=0), np.cov(points.T, bias=True)),
        (np.median(points, axis=0), 0),
    ):
        steps = []
        while len(steps) < 3 or steps[-2][0] - steps[-1][0] > 0.01:
            support_fraction, consistency_factor = (
                (0.75, 1.4120) if steps else (0.5, 1.9122)
            )
            # Points in the same distance bin are tied and split the subset's remaining weight equally.
            bins = np.floor(
                64
                * np.log1p(
                    reference_mahalanobis_distances(points, centre, cov + ridge) ** 2
                )
            )
            remaining = math.ceil(support_fraction * len(points)) - (
                bins < bins[:, None]
            ).sum(axis=1)
            weights = np.clip(remaining / (bins == bins[:, None]).sum(axis=1), 0, 1)
            centre = np.average(points, axis=0, weights=weights)
            cov = np.cov(points.T, bias=True, aweights=weights) * consistency_factor
            steps.append((np.linalg.slogdet(cov + ridge)[1], centre, cov + ridge))
        candidates += steps[1:]
    return min(candidates, key=lambda step: step[0])[1:]


def reference_mahalanobis_distances(
    points: np.ndarray, centre: np.ndarray, cov: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        (((points - centre) @ np.linalg.inv(cov)) * (points - centre)).sum(axis=1)
    )


def reference_features(text: str) -> list[float]:
    _, n_words, word_chars, n_symbols, n_dup_lines, n_repeats, _ = (
        expected_base_metrics(None, text)
    )
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    char_features = [
        math.sqrt(n_symbols / n_words),
        math.sqrt(sum(map(str.isupper, text)) / word_chars),
    ]
    repeat_features = [
        math.sqrt(n / total) * (total + 1) / (total - n + 1)
        for n, total in ((n_dup_lines, n_lines), (n_repeats, n_words))
    ]
    return [math.log(word_chars / n_words), *char_features, *repeat_features]


def test_distances_and_verdicts_match_numpy_reference(spark):
    rng = random.Random(6)
    sizes = {"large": 200, "middling": 25, "tiny": 3}

    def make_text(title_case_rate: float) -> str:
        symbol_rate = rng.choice([0, 0, 0, 0, 0.01, 0.02, 0.05, 0.7])
        words = [
            word.title() if rng.random() < title_case_rate else word
            for word in generate_words(rng, 150)
        ]
        return " ".join(word + "#" * (rng.random() < symbol_rate) for word in words)

    sources = np.repeat(list(sizes), list(sizes.values()))
    rows = [
        (n, make_text(0.5 if source == "middling" else 0.1), "en", source)
        for n, source in enumerate(sources.tolist())
    ]
    points = np.round([reference_features(row[1]) for row in rows], 3)
    ridge = np.diag([min_std**2 for _, min_std in QualityRules().features])
    (pooled_centre, pooled_cov), expected = reference_robust_estimate(points, ridge), []
    for source, size in sizes.items():
        (centre, cov), shrinkage = (
            reference_robust_estimate(points[sources == source], ridge),
            0.5 ** (size / 20) ** 2,
        )
        delta = centre - pooled_centre
        cov = (
            (1 - shrinkage) * cov
            + shrinkage * pooled_cov
            + shrinkage * (1 - shrinkage) * np.outer(delta, delta)
        )
        expected += reference_mahalanobis_distances(
            points[sources == source], centre - shrinkage * delta, cov
        ).tolist()
    actual = sorted(evaluate_quality(documents(spark, rows)).collect())
    assert [row.distance for row in actual] == pytest.approx(expected, rel=1e-3)
    assert [row.kept for row in actual] == [
        distance**2 <= 25.745 for distance in expected
    ]
    assert 10 < sum(not row.kept for row in actual) < 60


def test_rejects_excessive_line_or_word_repetition_in_clean_cohort(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 200) for _ in range(80)]
    lines = [sentence(rng, 20) for _ in range(9)]
    passage = sentence(rng, 45)
    # Three synthetic cases: 50% duplicate lines, 45% repeated words, and a single duplicate line.
    texts.append("\n".join(f"{line}\nkalomi" for line in lines) + "\nkalomi\nkalomi")
    texts.append(f"{passage} {sentence(rng, 110)} {passage}")
    texts.append("\n".join(["kalomi", *lines, "kalomi"]))
    rejected_df = evaluate_quality(documents(spark, numbered(texts))).where("NOT kept")
    assert sorted(rejected_df.select("doc_id", "base_failed").collect()) == [
        (80, False),
        (81, False),
    ]


def test_handles_identical_texts_and_inputs_without_valid_rows(spark):
    identical_rows = numbered([sentence(random.Random(3), 60)] * 40)
    assert collect_sorted(
        evaluate_quality(documents(spark, identical_rows))
        .select("kept", F.round("distance", 4))
        .distinct()
    ) == [(True, 0)]
    assert (
        drop_low_quality(
            documents(spark, [(None, None, None, None), (1, "short", "en", "web")])
        ).count()
        == 0
    )
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_job_keeps_good_sample_documents_and_rejects_bad_ones(spark, medium_dir):
    verdicts = quality_verdicts(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        verdicts.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
