"""License detection using the Dice coefficient between sets of word bigrams.

A license is usually a small part of a document, so templates are compared with *passages* rather than whole texts. With
a threshold ``t``, a passage can only match a template of ``n`` bigrams if it has between ``n * t / (2 - t)`` and
``n * (2 - t) / t`` bigrams, and their overlap is at least that lower bound. These bounds prune nearly all templates
for a document, and nearly all passages for a template, with no false negatives.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, get

from plantilla.llm.batches import Columns, map_chunks
from plantilla.llm.corpus import texts
from plantilla.llm.license_templates import TEMPLATES
from plantilla.llm.ragged import Ragged, concat_ranges
from plantilla.llm.words import Words, shingles

_MAX_TEMPLATE_CHARS = 1 << 24
_TOLERANCE = 1e-9


class LicenseMatch(NamedTuple):
    """A match for ``license`` over the zero-based word range ``[start, end)`` of the normalized text."""

    license: str
    dice: float
    start: int
    end: int
    evidence: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licenses in each document. ``templates`` holds (name, text) pairs with at least two words per text.

    Returns ``doc_id``, the best match's ``license`` and ``dice`` (null if nothing matches), the sorted names of all
    ``licenses``, and the ``matches``, best first. Matching ignores case, punctuation, line breaks and the spelling
    "licence", but treats a version such as 2.1 as one word. Template phrases in square brackets are required, so an
    unknown license or version yields no match instead of matching the most similar template.

    Matches are ranked by ``evidence``, the Dice coefficient times the template size, so a full license text outranks
    the "All rights reserved" above it. Among overlapping passages only the best is kept, with ties broken by longest
    passage, earliest start, then license name. Texts are never truncated, and the scan needs no shuffle.
    """
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates go to every task and may hold {_MAX_TEMPLATE_CHARS} characters at most"
        )
    index = _TemplateIndex(templates, threshold)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], index.matches(_words(batch["text"]))

    match_schema = "struct<license: string, dice: double, start: long, end: long, evidence: double>"
    best_match = get("matches", 0)
    return map_chunks(
        texts(docs), scan_batch, f"doc_id long, matches array<{match_schema}>"
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _words(column: pa.Array) -> Ragged:
    """Normalize, tokenize and hash texts. A period between digits becomes a letter so that versions stay one token."""
    raw = Ragged.from_bytes(
        pc.replace_substring(pc.ascii_lower(column), "licenc", "licens")
    )
    data = raw.values.copy()
    dot_positions = np.flatnonzero(raw.values[1:-1] == ord(".")) + 1
    dot_positions = dot_positions[
        (data[dot_positions - 1] - ord("0") < 10)
        & (data[dot_positions + 1] - ord("0") < 10)
    ]
    data[np.setdiff1d(dot_positions, [raw.offsets, raw.offsets - 1])] = ord("p")
    return Words.terms(
        Ragged(data, raw.offsets).to_bytes().view(pa.large_string())
    ).hashes()


class _TemplateIndex:
    """The bigram set of each template, with an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        template_texts = [text for _, text in templates]
        bigram_sets = [
            np.unique(row)
            for row in shingles(_words(pa.array(template_texts, pa.string())), 2).rows()
        ]
        required_phrases = (
            _words(pa.array(re.findall(r"\[(.*?)\]", text), pa.string()))
            for text in template_texts
        )
        self.required = [
            [phrase.tobytes() for phrase in phrases.rows()]
            for phrases in required_phrases
        ]
        self.names = [name for name, _ in templates]
        self.threshold = threshold
        self.sizes = np.array([len(bigrams) for bigrams in bigram_sets])
        if not (len(bigram_sets) and self.sizes.all() and 0 < threshold <= 1):
            raise ValueError(
                "Give templates of two words or more, and a threshold above 0 and up to 1"
            )
        self.fewest = np.ceil(
            self.sizes * threshold / (2 - threshold) - _TOLERANCE
        ).astype(np.int64)
        self.most = np.floor(
            self.sizes * (2 - threshold) / threshold + _TOLERANCE
        ).astype(np.int64)
        vocabulary, codes = np.unique(np.concatenate(bigram_sets), return_inverse=True)
        self.known, self.codes = pd.Index(vocabulary), Ragged.of_lengths(
            codes, self.sizes
        )
        self.holders = Ragged.of_lengths(
            self.codes.owners()[np.argsort(codes, kind="stable")], np.bincount(codes)
        )

    def matches(self, words: Ragged) -> list[list[LicenseMatch]]:
        """Return the non-overlapping license matches for each row, best first."""
        bigrams = shingles(words, 2)
        codes = Ragged(self.known.get_indexer(bigrams.values), bigrams.offsets)
        hits = codes.where(codes.values >= 0)
        rows, hit_codes = np.divmod(
            np.unique(hits.owners() * len(self.known) + hits.values), len(self.known)
        )
        n_templates = self.holders.lengths[hit_codes]
        template_ids = self.holders.values[
            concat_ranges(self.holders.offsets[hit_codes], n_templates)
        ]
        pairs, overlap_counts = np.unique(
            rows.repeat(n_templates) * len(self.names) + template_ids,
            return_counts=True,
        )
        row_matches = [[] for _ in range(bigrams.n_rows)]
        for pair in pairs[
            overlap_counts >= self.fewest[pairs % len(self.names)]
        ].tolist():
            row, template_id = divmod(pair, len(self.names))
            if self._has_required(words.row(row), template_id):
                passages = self._passages(bigrams.row(row), codes.row(row), template_id)
                row_matches[row] += (
                    p
                    for p in passages
                    if self._has_required(words.row(row)[p.start : p.end], template_id)
                )
        return [
            _drop_overlapping_matches(candidates) if candidates else []
            for candidates in row_matches
        ]

    def _has_required(self, words: np.ndarray, template_id: int) -> bool:
        return all(phrase in words.tobytes() for phrase in self.required[template_id])

    def _passages(
        self, bigrams: np.ndarray, codes: np.ndarray, template_id: int
    ) -> Iterator[LicenseMatch]:
        """Yield the best passage starting at each occurrence of a template bigram, if it meets the threshold.

        A passage's score changes only at the first occurrence of each bigram. Start positions are scanned in reverse
        so that these first occurrences can be reused from one start to the next, capped at the upper size bound.
        """
        in_template = np.isin(codes, self.codes.row(template_id))
        first_seen = np.empty(0, np.int64)
        prev_start = len(bigrams)
        for start in np.flatnonzero(in_template)[::-1].tolist():
            positions = np.append(np.arange(start, prev_start), first_seen)
            prev_start = start
            first_seen = positions[
                np.sort(np.unique(bigrams[positions], return_index=True)[1])[
                    : self.most[template_id]
                ]
            ]
            dice = (
                2
                * np.cumsum(in_template[first_seen])
                / (self.sizes[template_id] + np.arange(1, len(first_seen) + 1))
            )
            best = dice.argmax()
            if dice[best] >= self.threshold - _TOLERANCE:
                evidence = float(dice[best] * self.sizes[template_id])
                yield LicenseMatch(
                    self.names[template_id],
                    float(dice[best]),
                    start,
                    int(first_seen[best]) + 2,
                    evidence,
                )


def _drop_overlapping_matches(candidates: list[LicenseMatch]) -> list[LicenseMatch]:
    is_covered = np.zeros(max(match.end for match in candidates), bool)
    selected = []
    candidates.sort(
        key=lambda match: (
            -match.evidence,
            match.start - match.end,
            match.start,
            match.license,
        )
    )
    for match in candidates:
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            selected.append(match)
    return selected
