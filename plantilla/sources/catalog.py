"""Register datasets in the Spark catalog so they can be queried by name in SQL.

Paths are made absolute first, because the catalog resolves relative paths against the database location.
"""

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from plantilla.sources.files import CSV_DIALECT
from plantilla.sources.footers import infer_merged_schema
from plantilla.sources.large_csv import (
    infer_csv_schema,
    is_set,
    parsed_as,
    scan_csv_as_text,
    splittable_above,
)
from plantilla.sources.storage import qualify_path, exists
from plantilla.workspace import make_scratch_path, make_unique_name

log = logging.getLogger(__name__)

# Spark's partition directory naming: the characters it escapes and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 200


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table."""

    name: str
    provider: str
    location: str | None
    partitioned_by: Sequence[str]
    options: Mapping[str, str]
    properties: Mapping[str, str]


def quote(identifier: str) -> str:
    """Quote an identifier for generated SQL. Unquoted, a name such as ``antigüedad`` would not parse."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified_name(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = (
        f" LOCATION {_sql_literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{location_clause}")


def create_unique_database(spark: SparkSession) -> str:
    """Create a uniquely named database for jobs that have no target database configured."""
    database = make_unique_name("plantilla")
    create_database(spark, database, make_scratch_path(spark, "database"))
    return database


def create_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    path: str,
    by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> str:
    """Create an external Parquet table at ``path`` if it does not exist, and return its qualified name.

    No files are modified. The partition columns ``by`` come last in the table schema. Partitions are not registered
    until :func:`repair_partitions` runs.
    """
    create_database(spark, database)
    name = qualified_name(database, table)
    clauses = [
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) USING parquet"
    ]
    if by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quote, by))})")
    clauses.append(f"LOCATION {_sql_literal(qualify_path(spark, path))}")
    if properties:
        clauses.append(f"TBLPROPERTIES ({_format_sql_properties(properties)})")
    spark.sql(" ".join(clauses))
    return name


def create_or_replace_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    path: str,
    by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> str:
    """Like :func:`create_external_table`, but replace an existing table whose location or schema differs."""
    name = qualified_name(database, table)
    if spark.catalog.tableExists(name) and not _table_definition_matches(
        spark, name, schema, path
    ):
        _drop_external_table(spark, database, table)
    return create_external_table(spark, database, table, schema, path, by, properties)


def repair_partitions(
    spark: SparkSession, name: str, changed_partitions: Iterable[Sequence] | None = None
) -> None:
    """Sync the catalog with storage: add new partitions, drop missing ones and invalidate cached file listings.

    This lists the whole table unless ``changed_partitions`` gives the values of the partitions that were written or
    deleted. In that case only their directories are checked, so the cost is independent of table size.
    """
    if changed_partitions is None:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    else:
        entry = get_catalog_entry(spark, name)
        changed_partitions = iter(changed_partitions)
        while chunk := list(islice(changed_partitions, _PARTITIONS_PER_STATEMENT)):
            specs_to_add, specs_to_drop = [], []
            for spec, partition_path in dict(
                _partition_spec_and_path(entry, values) for values in chunk
            ).items():
                (
                    specs_to_add if exists(spark, partition_path) else specs_to_drop
                ).append(spec)
            if specs_to_add:
                spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs_to_add)}"
                )
            if specs_to_drop:
                spark.sql(
                    f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs_to_drop)}"
                )
    spark.catalog.refreshTable(name)


def register_parquet(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    data_schema: StructType | None = None,
) -> str:
    """Register a Parquet directory with its current partitions and merged schema, and return the qualified name.

    Pass ``data_schema`` to skip the footer scan in :func:`~plantilla.sources.footers.infer_merged_schema`, which warns
    if a column has multiple types and fails if they are incompatible, leaving any existing registration unchanged.
    Partition columns are declared as strings, because type inference would turn the value ``007`` into 7.
    """
    data_schema = data_schema or infer_merged_schema(spark, path)
    by = [
        name
        for name in spark.read.schema(data_schema).parquet(path).columns
        if name not in data_schema.names
    ]
    schema = StructType(
        [*data_schema, *[StructField(name, StringType()) for name in by]]
    )
    _drop_external_table(spark, database, table)
    name = create_external_table(spark, database, table, schema, path, by)
    if by:
        repair_partitions(spark, name)
    return name


def register_csv(
    spark: SparkSession, path: str, database: str, table: str, **options: str
) -> str:
    """Register a directory of CSV files that share a header, and return the qualified name.

    Column names come from the header and types are inferred from all rows. A mismatched header fails the read, whereas
    Spark's default would load values into the wrong columns. ``options`` are passed to Spark's CSV reader; with
    ``inferSchema="false"`` every column is a string. Inference on large files is parallelized, even with ``multiLine``.
    """
    options = {
        **CSV_DIALECT,
        "inferSchema": "true",
        "enforceSchema": "false",
        **options,
    }
    path = qualify_path(spark, path)
    schema = None
    if (
        is_set(options, "inferSchema")
        and is_set(options, "multiLine")
        and not _has_partitions(spark, path)
    ):
        threshold = splittable_above(spark, path, options)
        schema = (
            None
            if threshold is None
            else infer_csv_schema(spark, path, options, threshold)
        )
    return register_source(
        spark, database, table, "csv", {**options, "path": path}, schema=schema
    )


def register_source(
    spark: SparkSession,
    database: str,
    table: str,
    provider: str,
    options: Mapping[str, str],
    properties: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> str:
    """Register any Spark data source, such as ``jdbc``, as a catalog table and return its qualified name.

    If ``schema`` is omitted, it is inferred from the source.
    """
    _drop_external_table(spark, database, table)
    name = qualified_name(database, table)
    properties_clause = (
        f" TBLPROPERTIES ({_format_sql_properties(properties)})" if properties else ""
    )
    columns = f" ({_columns_ddl(schema)})" if schema else ""
    spark.sql(
        f"CREATE TABLE {name}{columns} USING {provider} OPTIONS ({_format_sql_properties(options)}){properties_clause}"
    )
    return name


def get_catalog_entry(spark: SparkSession, name: str) -> CatalogEntry:
    """Return a table's catalog metadata. The options may contain credentials."""
    details = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    provider = details.get("provider", "").lower()
    options = details.get("storage_properties", {})
    if provider == "jdbc":
        # DESCRIBE output is meant for display and omits the URL, so fetch the options the way Spark's reader does.
        state = spark._jsparkSession.sessionState()
        props = (
            state.catalog()
            .getTableMetadata(state.sqlParser().parseTableIdentifier(name))
            .storage()
            .properties()
        )
        options = dict(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(props))
    partition_cols = details.get("partition_columns", [])
    properties = details.get("table_properties", {})
    return CatalogEntry(
        name, provider, details.get("location"), partition_cols, options, properties
    )


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Refresh and read a CSV, Parquet or JDBC table from the catalog.

    Spark reads each multiline CSV file in a single task. This function splits large files across tasks and
    preserves line breaks inside values.
    """
    name = qualified_name(database, table)
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    entry = get_catalog_entry(spark, name)
    is_multiline_csv = entry.provider == "csv" and is_set(entry.options, "multiLine")
    if not is_multiline_csv or (threshold := _split_threshold(spark, entry)) is None:
        return df
    raw_df = scan_csv_as_text(
        spark, entry.location, df.columns, entry.options, threshold
    )
    typed_cols = (
        parsed_as(col(quote(field.name)), field.dataType).alias(field.name)
        for field in df.schema
    )
    return raw_df.select(*typed_cols)


def scan_as_written(spark: SparkSession, entry: CatalogEntry) -> DataFrame:
    """Like :func:`scan_catalog_table`, but read CSV columns as strings regardless of their inferred types.

    Values such as ``007`` and ``3e4`` are therefore not parsed as numbers. Quoted line breaks are always honoured. CSV
    tables gain two columns: ``_malformed_line`` (the raw record if its field count is wrong) and ``_source_file``.
    """
    if entry.provider != "csv":
        spark.catalog.refreshTable(entry.name)
        return spark.table(entry.name)
    columns = spark.table(entry.name).columns
    return scan_csv_as_text(
        spark, entry.location, columns, entry.options, _split_threshold(spark, entry)
    )


def warn_if_temporary(spark: SparkSession, name: str) -> None:
    """Log a warning if the current catalog is in-memory, since table ``name`` will not persist after the run."""
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if is_in_memory and spark.catalog.currentCatalog() == "spark_catalog":
        log.warning(
            "The catalog is in memory and will forget %s after this run; use a metastore or a registry",
            name,
        )


def _split_threshold(spark: SparkSession, entry: CatalogEntry) -> int | None:
    return (
        None
        if entry.partitioned_by
        else splittable_above(spark, entry.location, entry.options)
    )


def _has_partitions(spark: SparkSession, path: str) -> bool:
    return len(spark.read.text(path).columns) > 1


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _partition_spec_and_path(entry: CatalogEntry, values: Sequence) -> tuple[str, str]:
    """Return the SQL partition spec and directory path for the given partition values."""

    def escape_path_name(text: str) -> str:
        return re.sub(
            _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text
        )

    spec_terms, path_segments = [], [entry.location]
    for column, value in zip(entry.partitioned_by, values, strict=True):
        text = (
            ""
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )
        spec_terms.append(f"{quote(column)} = {_sql_literal(text) if text else 'NULL'}")
        path_segments.append(
            f"{escape_path_name(column)}={escape_path_name(text) or _HIVE_DEFAULT_PARTITION}"
        )
    return f"PARTITION ({', '.join(spec_terms)})", "/".join(path_segments)


def _drop_external_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its files."""
    create_database(spark, database)
    name = qualified_name(database, table)
    if not spark.catalog.tableExists(name):
        return
    details = _get_table_details(spark, name)
    if details.get("Type") == "MANAGED" and details.get("Provider") != "jdbc":
        raise ValueError(f"{name} is a managed table; choose another name")
    spark.sql(f"DROP TABLE {name}")


def _table_definition_matches(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> bool:
    location = _get_table_details(spark, name).get("Location")
    if not location or qualify_path(spark, location) != qualify_path(spark, path):
        return False
    return dict(spark.table(name).dtypes) == {
        field.name: field.dataType.simpleString() for field in schema
    }


def _get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in properties.items()
    )
