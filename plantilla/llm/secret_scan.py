"""Scan documents for credentials, using a trigram index to prefilter the rules to run on each document.

Each rule's regex is compiled to a Boolean trigram query. The index returns candidate documents, which are then
verified with the regex. Rules with no required trigrams run on every document.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnull, lit, size, when

from plantilla.llm.batches import Columns, map_chunks
from plantilla.llm.corpus import make_lookup_join, stored_steps, texts
from plantilla.llm.trigram_index import (
    find_candidates,
    index_trigrams,
    find_unindexed_documents,
)
from plantilla.llm.trigram_queries import TrigramQuery
from plantilla.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of ``pattern`` in ASCII mode.

    A match is discarded if capture group ``value_group`` has fewer than ``min_length`` characters, or a Shannon entropy
    below ``min_entropy`` bits per character.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.value_group] or ""
            if len(value) >= self.min_length and (
                not self.min_entropy or _entropy(value) >= self.min_entropy
            ):
                yield match.span()


# Assignments to secret-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules, plus documented formats of common credentials and generic high-entropy Base64 strings.
SECRET_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=\w)://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
    SecretRule(
        "bearer", r"(?i)\bbearer\x20+([\w.~+/-]{20,}=*)", value_group=1, min_entropy=3.5
    ),
    SecretRule("github_token", r"\b(gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("random_base64", r"[A-Za-z0-9+/]{40,}={0,2}", min_entropy=4.5),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
    redact: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of the secrets detected in each row.

    With ``redact``, also return ``text`` with each secret replaced by ``[kind]``. A span has a ``kind`` and the
    ``start`` and exclusive ``end`` of the full match, as zero-based code point offsets. Spans are sorted by start, then
    by rule order. Spans of different kinds may overlap, in which case they are merged for redaction.

    ``index`` is a stored result of :func:`~plantilla.llm.trigram_index.index_trigrams`. Documents whose ID is missing
    from it, or all documents if it is omitted, are indexed for this scan. If a text changes under an existing ID, the
    caller must append it to the index.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null or duplicate ID each get the
    spans of their own text. Other columns are ignored, and empty input gives an empty result.
    """
    queries = {rule.kind: TrigramQuery.of_pattern(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    indexable_queries = {
        kind: query for kind, query in queries.items() if not query.admits_everything
    }
    index = (
        index_trigrams(docs)
        if index is None
        else index.unionByName(index_trigrams(find_unindexed_documents(docs, index)))
    )
    with stored_steps(docs.sparkSession, "secrets") as checkpoint:
        index_hits = checkpoint(find_candidates(index, indexable_queries))
        hit_counts = index_hits.groupBy("query").agg(F.sum(size("doc_ids"))).collect()
        # If most documents are candidates for a rule, a full scan is cheaper than joining the candidate list.
        n_docs = docs.count()
        prefiltered_kinds = indexable_queries.keys() - {
            kind for kind, count in hit_counts if 2 * count > n_docs
        }
        candidates = index_hits.where(col("query").isin(*prefiltered_kinds)).select(
            explode("doc_ids").alias("doc_id"), "query"
        )
        candidates = materialize(
            candidates.groupBy("doc_id").agg(collect_set("query").alias("kinds")),
            "candidates",
        )

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        doc_texts, spans = chunk["text"].to_pylist(), []
        for text, kinds in zip(doc_texts, chunk["kinds"].to_pylist()):
            candidate_rules = (
                rule
                for rule in rules
                if rule.kind not in prefiltered_kinds or rule.kind in (kinds or ())
            )
            spans.append(
                sorted(
                    (
                        (rule.kind, *span)
                        for rule in candidate_rules
                        for span in rule.spans(text)
                    ),
                    key=_span_start,
                )
            )
        return (
            chunk["doc_id"],
            spans,
            *([list(map(_redact_spans, doc_texts, spans))] if redact else []),
        )

    docs_with_kinds = make_lookup_join(candidates.count(), ["doc_id"], ["text"])(
        texts(docs), candidates, "left"
    )
    # Rows with a null ID cannot be looked up in the index, so run every rule on them.
    docs_with_kinds = docs_with_kinds.withColumn(
        "kinds", when(isnull("doc_id"), lit(list(queries))).otherwise(col("kinds"))
    )
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_chunks(
        docs_with_kinds, scan_chunk, f"{schema}, text string" if redact else schema
    )


def _span_start(span: tuple[str, int, int]) -> int:
    return span[1]


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _redact_spans(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
