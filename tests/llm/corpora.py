"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random
import re
import zlib

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "class_id",
        "size",
        "hash",
        "key",
        "row",
        "place",
        "cohort",
        "count",
        "label",
        "order",
        "bucket",
    ),
    *(
        "held_out",
        "n_words",
        "kept",
        "epochs",
        "threshold",
        "item_id",
        "unwanted_id",
        "spans",
        "id_hash",
        "x0",
    ),
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "su",
    "ran",
    "vé",
    "do",
    "ñu",
    "pel",
    "zi",
    "ost",
    "ba",
    "gu",
    "fen",
    "xa",
)


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def is_in_hash_bucket(doc_id: int | None, bucket: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == bucket


def make_edge_case_rows(long_doc_words: int = 60_000) -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, unusual whitespace, and duplicate rows and ids."""
    rng = random.Random(11)
    duplicate_row = (9_010, sentence(rng, 70), "en", "web")
    return [
        (9_000, None, "en", "web"),
        (9_001, "", None, "web"),
        (9_002, " \t\r\n\x0b\x0c ", "en", None),
        (9_003, "uno", None, None),
        (
            9_004,
            "Ünï cödé 😀 日本語　です A\x00B \x1f   end\n\nend\n \nend\r\n",
            "en",
            "",
        ),
        (9_005, sentence(rng, long_doc_words), "en", "web"),
        (9_006, "x" * 20_000, "en", "web"),
        (9_007, "again " * 500, "en", "web"),
        (9_008, "### $$$ | <> %", "en", "web"),
        (None, sentence(rng, 60), "en", "web"),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (9_011, sentence(rng, 55), "en", "web"),
        (9_011, sentence(rng, 65), "en", "web"),
        (-5, sentence(rng, 80), "en", "web"),
    ]


def numbered(
    texts: list[str], lang: str = "en", source: str = "web", first_id: int = 0
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS} | {
        "meta.tags": create_map(lit("a"), lit(1))
    }
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra)


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return connection.execute(sql).fetchall()


def assert_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    ]


def levenshtein(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
