"""Shared Spark helpers for reading documents, checkpointing intermediate results and joining results back."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    split,
    struct,
    to_json,
)

from plantilla.operators.columns import require_columns
from plantilla.operators.skew import lookup_join
from plantilla.workspace import Scratch, materialize

WHITE_SPACE = r"\x20\x09-\x0D"

_MAX_BROADCAST_ROWS = 100_000
_MAX_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file on the submitting machine, under ``folder`` or else ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as non-null valid UTF-8, and any ``extra_columns``."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")


def group_key(*columns: str) -> Column:
    """Hash ``columns`` into a fixed-width, null-safe key."""
    return md5(to_json(struct(*columns)))


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi", column: str = "doc_id"
) -> DataFrame:
    """Semi-join ``docs`` to the materialized ``ids`` on ``column``; pass ``left_anti`` for the unmatched rows.

    The documents are shuffled only if there are too many ids to broadcast. Null ids never match.
    """
    lookup = ids.select(col(column).alias("listed_id")).alias("listed")
    lookup = broadcast(lookup) if ids.count() <= _MAX_BROADCAST_IDS else lookup
    return docs.alias("doc").join(
        lookup, col(f"doc.{column}") == col("listed.listed_id"), how
    )


def drop_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Remove rows of ``docs`` whose id is in ``unwanted``, preserving all columns. Matching is null-safe."""
    ids = materialize(unwanted.select("doc_id").distinct(), "unwanted")
    if not ids.where(isnull("doc_id")).isEmpty():
        docs = docs.where(isnotnull("doc_id"))
    return filter_by_ids(docs, ids, "left_anti")


def make_lookup_join(
    n_groups: int, keys: Sequence[str], spread_by: Sequence[str]
) -> Callable[..., DataFrame]:
    """Return a join function for a narrow lookup table of up to ``n_groups`` rows: broadcast if small, else salted."""
    if n_groups <= _MAX_BROADCAST_ROWS:
        return lambda rows, lookup, how="inner": rows.join(
            broadcast(lookup), list(keys), how
        )
    return lambda rows, lookup, how="inner": lookup_join(
        rows, lookup, keys, spread_by, how
    )


@contextmanager
def stored_steps(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints intermediate DataFrames for the duration of the block.

    A checkpointed DataFrame no longer needs its shuffle files, so inside the block Spark deletes them eagerly instead
    of at the next garbage collection. Call ``materialize`` inside the block on any result that must outlive it.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark, label) as scratch:
            yield scratch.keep
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
