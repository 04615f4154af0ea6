"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
data directory. Every stage except the last preserves the columns of ``docs``. Null and empty texts fail the quality
rules, and very long texts are evaluated and encoded without truncation. See the operators in ``plantilla.llm`` for how
ties and null or duplicate ids are handled. Empty input produces an empty token store.
"""

from pyspark.sql import DataFrame, SparkSession

from plantilla.llm.corpus import read_table
from plantilla.llm.decontamination import drop_contaminated
from plantilla.llm.mixing import mix_sources
from plantilla.llm.near_duplicates import drop_near_duplicates
from plantilla.llm.quality_rules import drop_low_quality
from plantilla.llm.queries import SOURCE_WEIGHTS, stored_token_checksums
from plantilla.workspace import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. A document sampled twice appears as two identical rows."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store, then read it back and return the location, length and checksum of each row."""
    return stored_token_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, storing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with Scratch(spark, "corpus_pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
