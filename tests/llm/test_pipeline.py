import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plantilla.llm.corpus import resolve_tokenizer_path
from plantilla.llm.queries import TOKENIZER
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    numbered,
    make_edge_case_rows,
    generate_words,
    sentence,
)

BENCHMARK_ITEM = (
    "which made up river runs through the seven valleys of the northern province"
)


def write_data_folder(spark, data_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [sentence(rng, 100) for _ in range(60)]
    rows = numbered(clean[:50], source="a", first_id=10) + numbered(
        clean[50:], source="b", first_id=60
    )
    # Document 1 is a low-quality copy of document 10. It is filtered out first, so deduplication must not drop 10.
    dirty = [
        clean[0].replace(" ", " | "),
        clean[1],
        clean[2] + " extra",
        f"{sentence(rng, 90)} {BENCHMARK_ITEM}",
    ]
    rows += [(1, dirty[0], "en", "a"), *numbered(dirty[1:], source="a", first_id=100)]
    rows += numbered(
        [" ".join(generate_words(rng, 5) * 20)], source="a", first_id=103
    ) + make_edge_case_rows(300)
    data_dir = write_data_folder(spark, tmp_path, rows)

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
        if name != "token_output":
            assert_columns_untouched(docs, input_df)

    valid_ids = Counter([*range(10, 70), -5, 9_005, 9_010, 9_011])
    assert id_counts["quality_rules"] == valid_ids + Counter(
        [100, 101, 102, 9_010, 9_011]
    )
    assert id_counts["near_dedup"] == valid_ids + Counter([102])
    assert id_counts["decontamination"] == valid_ids
    # Source b has twice the weight of source a and a fifth of its words.
    assert {id_counts["source_mixing"][doc_id] for doc_id in range(60, 70)} <= {2, 3}
    assert 5 < sum(id_counts["source_mixing"][doc_id] for doc_id in range(10, 60)) < 30
    assert id_counts["token_output"] == id_counts["source_mixing"]
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        docs.collect()
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_null_input_produces_empty_store(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.count() == 0
    )


def test_long_text_is_not_truncated_by_any_stage(spark, tmp_path):
    text = sentence(random.Random(2), 60_000)
    rows = numbered(
        [
            text,
            f"{text} extra",
            f"{sentence(random.Random(3), 60_000)} {BENCHMARK_ITEM}",
        ]
    )
    token_ids = (
        Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
        .encode(text, add_special_tokens=False)
        .ids
    )
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert result.select("doc_id", "n_tokens").collect() == [(0, len(token_ids) + 1)]
