"""The array code that runs inside tasks, against plain Python."""

import heapq
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantilla.llm import tokenizing
from plantilla.llm.alignment import edit_distances
from plantilla.llm.batches import chunks, align_batches_by_key
from plantilla.llm.block_max import BlockMaxIndex
from plantilla.llm.corpus import resolve_tokenizer_path
from plantilla.llm.covariance import chi_squared_quantile
from plantilla.llm.huffman import HuffmanCode, code_lengths
from plantilla.llm.lattice import Lattice, PieceTrie
from plantilla.llm.ragged import Ragged
from plantilla.llm.tokenizing import TextEncoder
from plantilla.llm.training import Calibration
from plantilla.llm.words import Words, occurrence_numbers, shingles
from tests.llm.corpora import levenshtein, split_terms, split_words

fast_settings = settings(max_examples=150, deadline=None, database=None)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array([value for row in rows for value in row], np.int64),
        [len(row) for row in rows],
    )


def to_word_lists(words: Words) -> list[list[str]]:
    return Ragged(words.strings(), words.offsets).to_lists().to_pylist()


@fast_settings
@given(st.lists(st.none() | st.text("aB1é日😀 \t\n\x0b\x0c\r\x1f\xa0", max_size=90)))
def test_words_are_the_runs_between_ascii_white_space_and_equal_only_if_their_hashes_are(
    texts,
):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(words) == [split_words(text) for text in texts]
    pairs = set(zip(words.strings().to_pylist(), words.hashes().values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hashed for _, hashed in pairs})
    )


@fast_settings
@given(st.lists(st.text("aB1É日 ,._-\n“”—«\xa0。", max_size=30)))
def test_terms_ignore_case_and_punctuation(texts):
    assert to_word_lists(Words.terms(pa.array(texts, pa.string()))) == [
        split_terms(text) for text in texts
    ]


def test_long_words_differ_in_their_last_byte_and_shingles_stay_within_their_text():
    texts = ["x" * size + last for size in (7, 8, 15, 31, 32, 500) for last in "ab"]
    assert len(set(Words.split(pa.array(texts)).hashes().values)) == len(texts)
    rows = list(
        shingles(Words.split(pa.array(["a b c a b", "c", "b a b"])).hashes(), 2).rows()
    )
    assert (
        list(map(len, rows)) == [4, 0, 2]
        and rows[0][0] == rows[0][3] == rows[2][1] != rows[2][0]
    )
    assert occurrence_numbers(np.array([7, 3, 7, 7, 3, 9])).tolist() == [
        0,
        0,
        1,
        2,
        1,
        0,
    ]


def test_chunks_keep_rows_and_groups_whole():
    batch = pa.record_batch(
        {
            "key": [1, 1, 1, 2, 3, 3, 3, 3],
            "text": ["ab", None, "cdefg", "", "h", "ij", "k", "l"],
        }
    )
    pieces = list(chunks([batch, batch.slice(0, 0)], "text", 2))
    assert len(pieces) > 2 and pa.concat_batches(pieces) == batch
    keys = [
        set(piece["key"].to_pylist()) for piece in align_batches_by_key(pieces, "key")
    ]
    assert (
        sum(map(len, keys)) == 3
        and pa.concat_batches(align_batches_by_key(pieces, "key")) == batch
    )


@fast_settings
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(0, 26)),
        min_size=1,
    )
)
def test_banded_alignment_is_the_edit_distance_up_to_its_limit(cases):
    left, right, limits = zip(*cases)
    expected = [
        distance if (distance := levenshtein(a, b)) <= limit else -1
        for a, b, limit in cases
    ]
    assert (
        edit_distances(make_ragged(left), make_ragged(right), np.array(limits)).tolist()
        == expected
    )


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    fitting = [
        (index, piece) for index, piece in enumerate(pieces) if word.startswith(piece)
    ]
    return [
        [index, *rest]
        for index, piece in fitting
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


@fast_settings
@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=5))
def test_the_lattice_sums_over_every_segmentation(words):
    pieces = [b"a", b"b", b"ab", b"ba", b"aab", b"bbbb"]
    chances = np.array([0.3, 0.25, 0.2, 0.1, 0.1, 0.05])
    lattice = Lattice(Ragged.from_bytes(pa.array(words)), PieceTrie(pieces))
    totals, counts = [], np.zeros(len(pieces))
    for frequency, word in enumerate(words, 1):
        paths = enumerate_segmentations(word.encode(), pieces)
        totals.append(sum(chances[path].prod() for path in paths))
        for path in paths:
            np.add.at(counts, path, frequency * chances[path].prod() / totals[-1])
    assert lattice.log_likelihoods(np.log(chances)) == pytest.approx(np.log(totals))
    assert lattice.expected_counts(
        np.log(chances), np.arange(1, len(words) + 1)
    ) == pytest.approx(counts)


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_search_equals_comparing_with_every_example(block_size):
    draw = np.random.default_rng(3)
    # Few distinct weights make many ties, which must go to the earlier example.
    shares = np.geomspace(0.005, 0.4, 30)
    examples, queries = (
        draw.integers(0, 4, (n, 30)) * (draw.random((n, 30)) < shares) / 4
        for n in (700, 300)
    )
    found, scores = BlockMaxIndex.build(*to_sparse(examples), 31, block_size).nearest(
        *to_sparse(queries), 9
    )
    for products, nearest, own in zip(
        queries @ examples.T, found.rows(), Ragged(scores, found.offsets).rows()
    ):
        expected = [
            row for row in np.argsort(-products, kind="stable")[:9] if products[row] > 0
        ]
        assert nearest.tolist() == expected and own == pytest.approx(products[expected])


def test_block_maxima_spare_the_blocks_of_other_subjects():
    draw = np.random.default_rng(4)
    subjects = draw.integers(0, 8, (1_000, 1)) == np.arange(80) // 10
    vectors = draw.random((1_000, 80)) * np.where(subjects, 1, 0.05)
    _, read = BlockMaxIndex.build(*to_sparse(vectors), 80, 16).products(
        *to_sparse(vectors[:50]), 5
    )
    assert read.mean() < 0.3


def to_sparse(matrix: np.ndarray) -> tuple[Ragged, np.ndarray]:
    rows, terms = np.nonzero(matrix)
    return Ragged.of_owners(terms, rows, len(matrix)), matrix[rows, terms]


def test_calibration_recovers_a_logistic_curve_and_is_defined_without_data():
    draw = np.random.default_rng(0)
    scores = draw.normal(size=20_000)
    labels = (
        draw.random(len(scores)) < Calibration(2.0, -1.0).probabilities(scores)
    ).astype(int)
    assert Calibration.fit(scores, labels) == pytest.approx((2.0, -1.0), abs=0.1)
    assert Calibration.fit(scores[:0], labels[:0]).probabilities(
        np.array([5.0])
    ) == pytest.approx([0.5])
    assert Calibration.fit(scores[:8], np.ones(8)).probabilities(
        np.array([-5.0])
    ) == pytest.approx([0.9])


def test_chi_squared_quantiles_match_the_printed_tables():
    found = [chi_squared_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.999, 5))]
    assert found == pytest.approx([3.841, 2 * math.log(2), 20.515], abs=1e-3)


def huffman_bits(counts: list[int]) -> int:
    heap, bits = sorted(counts), 0
    while len(heap) > 1:
        bits += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    return bits


@fast_settings
@given(st.lists(st.integers(1, 400), min_size=2, max_size=7))
def test_code_lengths_are_the_best_within_their_limit(counts):
    allowed = [
        option
        for option in itertools.product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-n for n in option) <= 1
    ]
    limited = code_lengths(np.array([0, *counts]), 3)
    assert limited[0] == 0 and tuple(limited[1:]) in allowed
    assert limited[1:] @ counts == min(np.dot(option, counts) for option in allowed)
    assert code_lengths(np.array(counts), 16) @ counts == huffman_bits(counts)


def test_codes_are_canonical_and_impossible_limits_are_refused():
    # By length and then by id, the codes are 1: 0, 3: 10, 0: 110 and 2: 111.
    bits, checkpoints = HuffmanCode(np.array([3, 1, 3, 2]), 2).encode(
        make_ragged([[1, 3, 0, 2], [3]])
    )
    assert bits.to_bytes().to_pylist() == [
        bytes([0b01011011, 0b10000000]),
        bytes([0b10000000]),
    ]
    assert checkpoints.to_lists().to_pylist() == [[0, 3], [0]]
    assert code_lengths(np.array([0, 9]), 4).tolist() == [0, 1]
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("max_bits", [9, 24])
def test_ids_survive_a_round_trip_and_each_block_decodes_alone(max_bits):
    draw = random.Random(1)
    code = HuffmanCode(
        code_lengths(
            np.array([1 + 2 ** (40 - id_) // 2**8 for id_ in range(40)] + [1] * 260),
            max_bits,
        ),
        16,
    )
    assert code.width == max_bits
    rows = [draw.choices(range(300), k=size) for size in (1, 0, 15, 16, 17, 500, 0)]
    bits, checkpoints = code.encode(make_ragged(rows))
    assert (
        code.decode(bits, checkpoints, np.array(list(map(len, rows))))
        .to_lists()
        .to_pylist()
        == rows
    )
    alone = Ragged.of_lengths(bits.row(5), [len(bits.row(5))]), make_ragged(
        [[checkpoints.row(5)[7]]]
    )
    assert code.decode(*alone, np.array([16])).values.tolist() == rows[5][112:128]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembering_pieces_never_changes_the_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 30_000)
    library = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    encoder = TextEncoder(resolve_tokenizer_path(name).read_text("utf-8"))
    parts = [
        "the",
        "É",
        "à",
        "12",
        "'s",
        "'",
        "!",
        "😀",
        "<|endoftext|>",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
    ]
    parts += [".", ",", "?", "\n", "\r"]
    parts += ["\x85", "\xa0", " ", " ", " ", " ", " ", "　"]
    draw = random.Random(5)
    for _ in range(20):
        texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(300)]
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected
