"""Toxicity scoring by a weighted k-nearest-neighbour vote over labelled examples, which are returned as evidence.

The search is exact and uses TF-IDF cosine similarity over all terms, with document frequencies from the whole corpus.
Toxicity depends on only a few terms, while most just reflect the topic, so terms that are predictive of the label are
boosted, as in supervised term weighting (Debole and Sebastiani, 2003).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    octet_length,
)

from plantilla.llm.batches import Columns, map_chunks
from plantilla.llm.corpus import stored_steps, texts
from plantilla.llm.tallies import COUNT_CHUNK_BYTES
from plantilla.llm.tfidf_search import ExampleIndex, TermCounts
from plantilla.llm.training import Calibration, sample_labelled_documents
from plantilla.llm.words import occurrence_numbers

_MIN_TERM_EXAMPLES = 3
# A neighbour at cosine distance d has weight (1 - d) / (d + _VOTE_SMOOTHING). The same constant is the weight of a
# prior vote for "not toxic".
_VOTE_SMOOTHING = 0.1


@dataclass(frozen=True)
class KnnConfig:
    """Configuration for the k-NN toxicity classifier.

    Term boosts are learned from a sample of up to ``max_labelled`` labelled texts totalling at most ``max_bytes``. Up
    to ``max_examples`` of these, totalling at most ``max_example_bytes``, are indexed, with classes balanced until one
    is exhausted. These limits bound the size of the broadcast index and the search cost per document.

    Every term has a boost of at least ``base_emphasis``. If its G-test against the labels passes a Bonferroni
    threshold, the boost grows with the absolute log odds ratio, reaching 1 at ``decisive_odds_ratio``. Setting
    ``base_emphasis`` to 1 gives plain TF-IDF.
    """

    neighbours: int = 15
    max_labelled: int = 50_000
    max_bytes: int = 1 << 28
    max_examples: int = 4_096
    max_example_bytes: int = 1 << 24
    base_emphasis: float = 0.01
    decisive_odds_ratio: float = 20.0
    block_size: int = 128


def score_toxicity(
    docs: DataFrame, labels: DataFrame, method: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` in [0, 1], and the nearest examples as ``evidence``, nearest first.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Documents are scored on their text alone, without truncation.
    Similarity ties are broken by lowest example id. Votes are calibrated on leave-one-out predictions for the examples
    and adjusted to the class prior of the labels. A text that shares no term with any example, such as an empty one,
    scores as if all its neighbours were non-toxic. Without labels, every score is 0.5.
    """
    k, corpus = method.neighbours, texts(docs)
    with stored_steps(docs.sparkSession, "toxicity") as persist:
        sample = sample_labelled_documents(
            docs, labels, method.max_labelled, method.max_bytes, persist
        )
        examples, oversampling_ratio = _select_balanced_examples(sample, method)
        boosts = _learn_term_weights(sample, method, persist)
        index = ExampleIndex(
            examples, corpus, boosts, method.base_emphasis, method.block_size, persist
        )
        leave_one_out = F.slice(
            F.filter("nearest", lambda neighbour: neighbour.example != col("doc_id")),
            1,
            k,
        )
        calibration_set = index.search(examples, k + 1).join(
            examples.select("doc_id", "label").distinct(), "doc_id"
        )
        calibration_set = calibration_set.select(
            _weighted_vote(leave_one_out).alias("vote"), "label"
        ).toArrow()
        calibration_set = calibration_set.sort_by(
            [("vote", "ascending"), ("label", "ascending")]
        )
        results = index.search(corpus, k)
    slope, intercept = Calibration.fit(
        calibration_set["vote"].to_numpy(), calibration_set["label"].to_numpy()
    )
    log_odds = (
        slope * _weighted_vote(col("nearest"))
        + intercept
        - math.log(oversampling_ratio)
    )
    return results.select(
        "doc_id",
        (1 / (1 + exp(-log_odds))).alias("score"),
        col("nearest").alias("evidence"),
    )


def _select_balanced_examples(
    sample: DataFrame, method: KnnConfig
) -> tuple[DataFrame, float]:
    """Select examples round-robin by class, within the size limits. Also return the toxic class's oversampling ratio."""
    metadata = (
        sample.select("order", "label", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("order")
    )
    sort_keys, labels, sizes = (column.to_numpy() for column in metadata.columns)
    interleaved = np.argsort(occurrence_numbers(labels), kind="stable")
    interleaved = interleaved[sizes[interleaved] <= method.max_example_bytes][
        : method.max_examples
    ]
    selected = interleaved[np.cumsum(sizes[interleaved]) <= method.max_example_bytes]
    clean_rate, toxic_rate = (np.bincount(labels[selected], minlength=2) + 1) / (
        np.bincount(labels, minlength=2) + 1
    )
    selected_keys = sample.sparkSession.createDataFrame(
        pa.table({"order": sort_keys[selected]})
    )
    return sample.join(broadcast(selected_keys), "order"), toxic_rate / clean_rate


def _learn_term_weights(
    sample: DataFrame, method: KnnConfig, persist: Callable
) -> DataFrame:
    """Return the ``hash`` and boost (``emphasis``) of each term significantly associated with the label."""

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        hashes, terms, _ = TermCounts.of(chunk["text"])
        toxic_doc_terms = terms.values[
            chunk["label"].to_numpy().repeat(terms.lengths) == 1
        ]
        return (
            hashes,
            np.bincount(terms.values),
            np.bincount(toxic_doc_terms, minlength=len(hashes)),
        )

    n, n_positive = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    partial_counts = map_chunks(
        sample,
        count_terms,
        "hash long, n long, toxic long",
        chunk_bytes=COUNT_CHUNK_BYTES,
    )
    terms = partial_counts.groupBy("hash").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    terms = persist(terms.where(col("n") >= _MIN_TERM_EXAMPLES))
    toxic_count = col("toxic")
    clean_count = col("n") - col("toxic")
    contingency_table = (
        toxic_count,
        clean_count,
        n_positive - toxic_count,
        n - n_positive - clean_count,
    )
    marginals = (col("n"), n - col("n"), lit(n_positive), lit(n - n_positive))
    g_statistic = 2 * (
        sum(map(_x_log_x, contingency_table))
        - sum(map(_x_log_x, marginals))
        + _x_log_x(lit(n))
    )
    log_odds_ratio = sum(
        sign * log(cell + 0.5) for sign, cell in zip((1, -1, -1, 1), contingency_table)
    )
    strength = least(
        F.abs(log_odds_ratio) / math.log(method.decisive_odds_ratio), lit(1.0)
    )
    boost = method.base_emphasis + (1 - method.base_emphasis) * strength
    return terms.where(g_statistic > 2 * math.log(terms.count() + 1)).select(
        "hash", boost.alias("emphasis")
    )


def _x_log_x(count: Column) -> Column:
    return count * log(greatest(count, lit(1)))


def _weighted_vote(neighbours: Column) -> Column:
    """Return the distance-weighted fraction of neighbours that are toxic."""

    def weighted_sum(get_value: Callable[[Column], Column | int]) -> Column:
        def add(acc: Column, neighbour: Column) -> Column:
            return acc + get_value(neighbour) * neighbour.similarity / (
                1 - neighbour.similarity + _VOTE_SMOOTHING
            )

        return aggregate(neighbours, lit(0.0), add)

    return weighted_sum(lambda neighbour: neighbour.label) / (
        weighted_sum(lambda neighbour: 1) + _VOTE_SMOOTHING
    )
