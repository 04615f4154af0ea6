import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from plantilla.llm.corpus import resolve_tokenizer_path
from plantilla.llm.queries import TOKENIZER, token_checksums
from plantilla.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import documents, numbered, make_edge_case_rows, sentence


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def test_token_ids_round_trip_in_document_order(
    spark, as_on_a_cluster, tmp_path, encode
):
    rng = random.Random(1)
    rows = (
        numbered([sentence(rng, rng.randrange(300)) for _ in range(200)])
        + make_edge_case_rows()
    )
    rng.shuffle(rows)
    path = str(tmp_path / "store")
    write_token_store(
        documents(spark, rows),
        path,
        resolve_tokenizer_path(TOKENIZER),
        max_bits=9,
        block_ids=32,
    )
    stored = sorted(read_token_store(spark, path).collect(), key=lambda row: row.start)

    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored
    )
    assert actual == Counter((doc_id, encode(text)) for doc_id, text, *_ in rows)
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    sorted_doc_ids = [None, None, *sorted(row[0] for row in rows if row[0] is not None)]
    files = sorted(Path(path, "documents").glob("part-*"))
    assert len(files) > 1 and [row.doc_id for row in stored] == sorted_doc_ids
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted_doc_ids

    assert max(pq.read_table(Path(path, "codebook"))["lengths"][0].as_py()) == 9
    encoded_rows = pq.read_table(Path(path, "documents")).to_pylist()
    assert all(
        len(row["bits"]) <= (9 * row["n_tokens"] + 7) // 8 for row in encoded_rows
    )
    assert all(
        len(row["checkpoints"]) == (row["n_tokens"] + 31) // 32 for row in encoded_rows
    )
    assert sorted(read_token_store(spark, path, 50, 52).collect()) == [
        row for row in stored if row.doc_id in (50, 51, 52)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", None, None)]])
def test_empty_or_eos_only_store_is_valid_and_cannot_be_overwritten(
    spark, tmp_path, rows
):
    write_token_store(
        documents(spark, rows),
        str(tmp_path / "store"),
        resolve_tokenizer_path(TOKENIZER),
    )
    stored = sorted(read_token_store(spark, str(tmp_path / "store")).collect())
    assert [(*row[:3], bytes(row.ids)) for row in stored] == [
        (1, 0, 1, bytes(4)),
        (2, 1, 1, bytes(4)),
    ][: len(rows)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, rows),
            str(tmp_path / "store"),
            resolve_tokenizer_path(TOKENIZER),
        )


def test_job_returns_offset_length_and_checksum_for_every_document(
    spark, small_dir, encode
):
    expected, offset = [], 0
    for row in sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect()):
        token_ids = encode(row.text)
        expected.append(
            (row.doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert sorted(token_checksums(spark, small_dir).collect()) == expected
