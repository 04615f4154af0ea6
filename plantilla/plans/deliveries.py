"""Pre-load checks on delivered files: employee file reconciliation and review document profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from plantilla.functions.parsing import parse_int
from plantilla.functions.text import empty_as_null
from plantilla.operators.clean import dedup_by_key, drop_blank_keys
from plantilla.operators.joins import union_all
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import employee_events, has_left
from plantilla.plans.ingest import accepted, employee_records
from plantilla.schemas import KEY, REVIEW_COLUMNS, TRACKED_COLUMNS
from plantilla.session import temporary_settings
from plantilla.sources.landing import RECORD_ORDER, readable_json_files
from plantilla.sources.tables import EMPLOYEE_FILES, REVIEW_FILES, Tables
from plantilla.workspace import Scratch, materialize

# Maps Spark type name prefixes to JSON value kinds. Any other type is a number.
_VALUE_KINDS = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# Duplicate keys must not make a whole file unparseable. Shredding is off because stored variants are exploded next.
_VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}


def reconcile(files: DataFrame, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare the latest delivered record per email with the employee's state as of that file's arrival.

    ``status`` is ``unknown`` if there is no existing record, ``left`` after an exit, and otherwise ``same`` or
    ``differs`` by department, title and salary. Empty strings are treated as null; salaries are compared numerically.
    """
    records = drop_blank_keys(accepted(employee_records(files)), KEY)
    latest = dedup_by_key(records, [KEY], [desc(name) for name in RECORD_ORDER])
    latest = latest.select(
        KEY,
        "archivo_id",
        col("recibido").alias("delivered"),
        _tracked_columns_struct().alias("file"),
    )
    latest = materialize(latest, "delivered")
    matched_changes = lookup_join(
        changes, latest.select(KEY, "delivered"), [KEY], ["cambio_id"]
    )
    known = employee_events(
        employees,
        matched_changes.where("vigente_desde <= delivered"),
        lit("on delivery"),
    )
    known = known.select(
        KEY,
        has_left().alias("left"),
        when(~has_left(), _tracked_columns_struct()).alias("known"),
    )
    status = when(col("left").isNull(), "unknown").when(col("left"), "left")
    status = status.when(col("file") == col("known"), "same").otherwise("differs")
    value_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in TRACKED_COLUMNS
        for side in ("file", "known")
    ]
    return latest.join(known, KEY, "left").select(
        KEY, "archivo_id", status.alias("status"), *value_cols
    )


def profile_documents(files: DataFrame) -> DataFrame:
    """Count the occurrences of each ``field_path`` and ``value_kind`` in the readable JSON uploads.

    Paths are dot-separated field names, with ``[]`` appended for array elements. No schema is assumed: documents
    are flattened iteratively, with one job per nesting level over the remaining nested values. If an object has
    duplicate keys, the last value is used.
    """
    with Scratch(files.sparkSession, "fields") as scratch, temporary_settings(
        files.sparkSession, _VARIANT_SETTINGS
    ):
        documents = posexplode(
            try_parse_json("contenido").cast("array<variant>")
        ).alias("position", "value")
        nested = readable_json_files(files).select("archivo_id", documents)
        nested = nested.withColumns(
            {"field_path": lit(None).cast("string"), "value_kind": lit("object")}
        )
        levels, n_nested = [], 1
        while n_nested:
            level, (n_nested,) = scratch.keep_and_measure(
                _explode_children(nested), count_if(_is_nested())
            )
            levels.append(level.drop("value"))
            nested = level.where(_is_nested())
        group_cols = ["field_path", "value_kind"]
        by_file = union_all(levels).groupBy(*group_cols, "archivo_id")
        by_file = by_file.agg(
            count("*").alias("n_values"),
            count_distinct("position").alias("n_documents"),
        )
        totals = by_file.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in ("n_values", "n_documents")),
            count("*").alias("n_files"),
            F.min("archivo_id").alias("first_archivo_id"),
        )
        is_expected = col("field_path").isin(*REVIEW_COLUMNS) & col("value_kind").isin(
            "string", "null"
        )
        return materialize(totals.withColumn("is_expected", is_expected), "fields")


def _tracked_columns_struct() -> Column:
    return struct(
        *(
            (parse_int if name == "sueldo" else empty_as_null)(name).alias(name)
            for name in TRACKED_COLUMNS
        )
    )


def _is_nested() -> Column:
    return col("value_kind").isin("object", "array")


def _explode_children(nested: DataFrame) -> DataFrame:
    """Explode each object or array into its direct children, keeping ``value`` only for nested children."""

    def to_child(path: Column, value: Column) -> Column:
        return struct(path.alias("field_path"), value.alias("value"))

    entries = map_entries(col("value").cast("map<string, variant>"))
    fields = transform(
        entries,
        lambda entry: to_child(
            concat_ws(".", "field_path", entry["key"]), entry["value"]
        ),
    )
    element_path = concat("field_path", lit("[]"))
    elements = transform(
        col("value").cast("array<variant>"), lambda value: to_child(element_path, value)
    )
    child_structs = when(col("value_kind") == "object", fields).otherwise(elements)
    children = nested.select(*RECORD_ORDER, inline(child_structs))

    kind_map = map_from_arrays(
        lit(list(_VALUE_KINDS)), lit(list(_VALUE_KINDS.values()))
    )
    type_name = substring_index(
        coalesce(schema_of_variant("value"), lit("VOID")), "<", 1
    )
    children = children.withColumn(
        "value_kind", coalesce(try_element_at(kind_map, type_name), lit("number"))
    )
    return children.withColumn("value", when(_is_nested(), col("value")))


def reconcile_employee_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown employees, leavers still listed and missed changes in the delivered employee files."""
    tables = Tables(spark, data_dir)
    return reconcile(tables.table(EMPLOYEE_FILES), tables.employees, tables.changes)


def crawl_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in the landed review documents, and flag unexpected ones."""
    return profile_documents(Tables(spark, data_dir).table(REVIEW_FILES))
