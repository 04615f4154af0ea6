"""Schema drift detection for a Parquet directory whose partitions were written with different schemas."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_set,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from plantilla.sources import catalog
from plantilla.sources.footers import (
    merge_schemas,
    iter_schema_variants,
    read_schema_fingerprints,
)


def crawl_drift(spark: SparkSession, path: str, database: str, table: str) -> DataFrame:
    """Register the directory as a table with the merged schema, and report schema drift per partition and column.

    The report contains the partition columns, ``column_name``, the ``stored_type`` in that partition's files, the
    registered ``table_type`` and ``n_filled``, the non-null count when read through the table. ``stored_type`` is
    null if no file in the partition has the column, and a ``|``-separated list if its files use different types.
    Data files are not modified. Raises an error if the types are incompatible or the directory has no Parquet files.
    """
    fingerprints = read_schema_fingerprints(spark, path)
    variants = list(iter_schema_variants(fingerprints))
    if not variants:
        raise FileNotFoundError(f"{path} has no Parquet file to take a schema from")
    schema = merge_schemas(variants)
    df = spark.table(catalog.register_parquet(spark, path, database, table, schema))
    partition_cols = [
        catalog.quote(name) for name in df.columns if name not in schema.names
    ]

    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("table_type"),
            count(catalog.quote(field.name)).alias("n_filled"),
        )
        for field in schema
    ]
    by_file = df.groupBy(
        struct(*partition_cols).alias("partition"),
        col("_metadata.file_path").alias("file"),
    )
    by_file = by_file.agg(array(*column_stats).alias("facts")).join(
        fingerprints, "file"
    )

    def align_to_schema(types_by_column: dict[str, str]) -> list[str | None]:
        return [types_by_column.get(name.lower()) for name in schema.names]

    types_by_variant = {
        variant.name: align_to_schema(
            {
                field.name.lower(): field.dataType.simpleString()
                for field in variant.schema
            }
        )
        for variant in variants
    }
    file_types = from_json(
        lit(json.dumps(types_by_variant)), "map<string, array<string>>"
    )[col("layout")]
    file_columns = by_file.select(
        "partition", inline(arrays_zip("facts", file_types.alias("stored_type")))
    )
    distinct_types = array_join(sort_array(collect_set("stored_type")), "|")
    report = file_columns.groupBy("partition", "facts.column_name", "facts.table_type")
    report = report.agg(
        distinct_types.alias("found"), F.sum("facts.n_filled").alias("n_filled")
    )
    stored_type = when(col("found") != "", col("found")).alias("stored_type")
    return report.select(
        "partition.*", "column_name", stored_type, "table_type", "n_filled"
    )
