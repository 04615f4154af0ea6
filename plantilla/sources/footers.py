"""Infer a merged schema for Parquet files with differing schemas by reading their footers in Spark tasks."""

import hashlib
import logging
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from plantilla.sources.storage import escape_glob
from plantilla.workspace import materialize

log = logging.getLogger(__name__)

# Spark's Parquet reader can losslessly widen a type to any later type in the same chain.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)
_MAX_DECIMAL_DIGITS = 38


class SchemaConflictError(ValueError):
    """Raised when a column has incompatible types across files."""


class SchemaVariant(NamedTuple):
    """A distinct schema and an example file. ``name`` is its fingerprint from :func:`read_schema_fingerprints`."""

    name: str
    example: str
    schema: StructType


def infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of all files under ``path``, widening column types where they differ."""
    try:
        return (
            spark.read.options(recursiveFileLookup=True, mergeSchema=True)
            .parquet(path)
            .schema
        )
    except (PySparkException, Py4JJavaError) as error:
        # Spark's mergeSchema fails on any type mismatch and does not report where it occurs.
        if "CANNOT_MERGE" not in str(error):
            raise
    return merge_schemas(
        list(iter_schema_variants(read_schema_fingerprints(spark, path)))
    )


def read_schema_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its URI (``file``), its ``path`` and a hash of its footer schema (``layout``).

    Tasks read only the footers if Arrow can access the filesystem, and otherwise load whole files through Spark.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = files_df.withColumn("file", col("_metadata.file_path"))

    def hash_schema(source: str | bytes) -> str:
        if isinstance(source, str):
            footer = pq.read_metadata(
                quote(source, safe="%/:=@").replace("s3a://", "s3://", 1)
            )
        else:
            footer = pq.read_metadata(pa.BufferReader(source))
        schema = footer.schema.to_arrow_schema().remove_metadata()
        spark_metadata = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata", b""
        )
        return hashlib.sha256(
            schema.serialize().to_pybytes() + spark_metadata
        ).hexdigest()

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [hash_schema(source.as_py()) for source in batch["source"]],
                batch["file"].type,
            )
            yield batch.drop_columns("source").append_column("layout", fingerprints)

    source_col = "file"
    try:
        for (file_uri,) in files_df.select("file").take(1):
            hash_schema(file_uri)
    except (OSError, pa.ArrowException):
        source_col = "content"
    sources_df = files_df.select("file", "path", col(source_col).alias("source"))
    return materialize(
        sources_df.mapInArrow(
            add_fingerprints, "file string, path string, layout string"
        ),
        "layouts",
    )


def iter_schema_variants(files_df: DataFrame) -> Iterator[SchemaVariant]:
    """Yield the distinct schemas found by :func:`read_schema_fingerprints`, most common first.

    Spark reads one example file per variant, so the types match what its Parquet reader infers.
    """
    variants_df = files_df.groupBy("layout").agg(
        F.min("path").alias("example"), count("*").alias("n_files")
    )
    for fingerprint, example, _ in variants_df.orderBy(
        desc("n_files"), "example"
    ).toLocalIterator():
        yield SchemaVariant(
            fingerprint,
            example,
            files_df.sparkSession.read.parquet(escape_glob(example)).schema,
        )


def merge_schemas(variants: Iterable[SchemaVariant]) -> StructType:
    """Merge schema variants, matching column names case-insensitively as the catalog does.

    Columns with multiple types are widened to a common type with a warning. If any have no common type, raise
    :class:`SchemaConflictError` listing all of them.
    """
    canonical_names, types_by_column = {}, {}
    for variant in variants:
        for field in variant.schema:
            name = canonical_names.setdefault(field.name.lower(), field.name)
            types_by_column.setdefault(name, {}).setdefault(
                field.dataType, variant.example
            )
    fields, conflicts = [], []
    for name, examples in types_by_column.items():
        message = f"{name} is " + " and ".join(
            f"{dtype.simpleString()} in {file}" for dtype, file in examples.items()
        )
        if (common_type := reduce(_find_common_type, examples)) is None:
            conflicts.append(message)
            continue
        if len(examples) > 1:
            log.warning("%s; it is read as %s", message, common_type.simpleString())
        fields.append(StructField(name, common_type))
    if conflicts:
        raise SchemaConflictError("; ".join(conflicts))
    return StructType(fields)


def _find_common_type(a: DataType | None, b: DataType) -> DataType | None:
    """Return the narrowest type that both inputs can be widened to, or ``None`` if there is none."""
    match a, b:
        case StructType(), StructType():
            fields = {field.name.lower(): (field.name, field.dataType) for field in a}
            for field in b:
                name, dtype = fields.get(
                    field.name.lower(), (field.name, field.dataType)
                )
                fields[name.lower()] = name, _find_common_type(dtype, field.dataType)
            if all(dtype is not None for _, dtype in fields.values()):
                return StructType([StructField(*field) for field in fields.values()])
        case ArrayType(), ArrayType() if (
            element_type := _find_common_type(a.elementType, b.elementType)
        ) is not None:
            return ArrayType(element_type)
        case MapType(), MapType() if (
            a.keyType == b.keyType
            and (value_type := _find_common_type(a.valueType, b.valueType)) is not None
        ):
            return MapType(a.keyType, value_type)
        case DecimalType(), DecimalType():
            scale = max(a.scale, b.scale)
            integer_digits = max(a.precision - a.scale, b.precision - b.scale)
            if integer_digits + scale <= _MAX_DECIMAL_DIGITS:
                return DecimalType(integer_digits + scale, scale)
        case DataType(), DataType():
            for chain in ([a.simpleString()], *_TYPE_WIDENING_CHAINS):
                if {a.simpleString(), b.simpleString()} <= set(chain):
                    return max(
                        a, b, key=lambda dtype: chain.index(dtype.simpleString())
                    )
    return None
