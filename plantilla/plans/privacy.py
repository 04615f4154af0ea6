"""Personal data handling: mart pseudonymization, audit sampling, and erasure of former employees' records."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from plantilla.functions.text import normalize_email
from plantilla.operators.joins import union_all
from plantilla.operators.ranking import sample_by_lowest_digest
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import has_left, get_latest_changes
from plantilla.plans.mart import employee_mart
from plantilla.schemas import KEY, LOAD_ORDER
from plantilla.sources import catalog, storage
from plantilla.sources.files import write_parquet
from plantilla.sources.partitioned import PartitionedTable
from plantilla.sources.tables import Tables
from plantilla.workspace import Scratch, materialize, make_scratch_path

ANALYST_COLUMNS = (
    "departamento",
    "puesto",
    "antiguedad",
    "proyecto",
    "horas_trabajadas",
    "rol",
    "nivel_rendimiento",
    "categoria_sueldo",
)

# Attributes a colleague is likely to know and could use to re-identify someone in the pseudonymized mart.
QUASI_IDENTIFIERS = ("departamento", "puesto", "antiguedad", "rol")

# For demonstration only: anyone who knows the secret can compute the pseudonymous key for any email.
DEMO_SECRET = "demo-secret"

# Target shard size, measured as uncompressed text.
BYTES_PER_SHARD = 1 << 29

_NORMALIZED_EMAIL = "_address"
_SHARD = "shard"


def keyed_digest(prefix: str) -> Column:
    """Return the SHA-256 hex digest of ``<prefix>:<email>``."""
    return sha2(concat(lit(f"{prefix}:"), KEY), 256)


def pseudonymize(mart: DataFrame, secret: str) -> DataFrame:
    """Drop names, emails, feedback and exact salaries, and add a hashed key that is stable for a given secret."""
    return mart.select(keyed_digest(secret).alias("person_key"), *ANALYST_COLUMNS)


def count_reidentifiable(df: DataFrame, k: int = 5) -> DataFrame:
    """Count employees per department whose quasi-identifiers are unique or shared by fewer than ``k`` people.

    A rating is exposed if everyone in the group has the same one, regardless of group size.
    """
    ratings = df.groupBy(*QUASI_IDENTIFIERS, "nivel_rendimiento").count()
    groups = ratings.groupBy(*QUASI_IDENTIFIERS).agg(
        F.sum("count").alias("size"), count("*").alias("n_ratings")
    )

    def count_employees_if(condition: Column) -> Column:
        return F.sum(when(condition, col("size")).otherwise(0))

    return groups.groupBy("departamento").agg(
        F.sum("size").alias("n_people"),
        count_employees_if(col("size") == 1).alias("n_unique"),
        count_employees_if(col("size") < k).alias("n_in_small_groups"),
        count_employees_if(col("n_ratings") == 1).alias("n_rating_exposed"),
    )


def draw_audit_sample(
    mart: DataFrame, one_in: int = 20, seed: str = "audit"
) -> DataFrame:
    """Sample one in ``one_in`` employees per department, rounded up. Deterministic for a given ``seed``."""
    employees = materialize(
        mart.select(KEY, "departamento", "sueldo", "rendimiento"), "auditable"
    )
    return sample_by_lowest_digest(
        employees, ["departamento"], keyed_digest(seed), one_in, "department_size"
    )


def leavers(changes: DataFrame) -> DataFrame:
    """Return the normalized emails of employees whose latest change is an exit."""
    return (
        get_latest_changes(changes.withColumn(KEY, normalize_email(KEY)))
        .where(has_left())
        .select(KEY)
    )


def open_sharded_copy(
    source: DataFrame,
    path: str,
    database: str,
    table_name: str,
    rows_per_shard: int | None = None,
) -> PartitionedTable:
    """Open the working copy of a source at ``path``, creating it on first use. Rows are sharded by email.

    The shard count scales with the source's size in bytes, or its row count if ``rows_per_shard`` is given, so the
    cost of erasing one person does not depend on the size of the source.
    """
    spark = source.sparkSession
    schema = StructType([*source.schema, StructField(_SHARD, IntegerType())])
    table = PartitionedTable(spark, database, table_name, path, schema, _SHARD)
    if storage.read_metadata(spark, _layout(table)):
        table.register()
    else:
        size = (
            count("*")
            if rows_per_shard
            else F.sum(octet_length(struct("*").cast("string")))
        )
        n_shards = max(
            1,
            math.ceil(
                (source.agg(size).first()[0] or 0) / (rows_per_shard or BYTES_PER_SHARD)
            ),
        )
        table.overwrite(
            source.withColumn(_SHARD, _shard_id(normalize_email(KEY), n_shards))
        )
        storage.write_metadata(spark, _layout(table), {"shards": n_shards})
    return table


def erase_by_email(table: PartitionedTable, emails: DataFrame) -> int:
    """Delete rows matching the normalized ``emails`` by rewriting the affected shards; return the deleted row count.

    Shards that none of the emails hash to are not read.
    """
    table.recover()
    keys = emails.toDF(_NORMALIZED_EMAIL)
    n_shards = storage.read_metadata(table.spark, _layout(table))["shards"]
    with Scratch(table.spark, "erasure") as scratch:
        candidates = scratch.keep(
            keys.select(
                _shard_id(col(_NORMALIZED_EMAIL), n_shards).alias(_SHARD)
            ).distinct()
        )
        matches = (
            _read_shards(table, candidates)
            .groupBy(_SHARD, _NORMALIZED_EMAIL)
            .count()
            .join(keys, _NORMALIZED_EMAIL, "left_semi")
        )
        shards, (n_erased,) = scratch.keep_and_measure(
            matches.groupBy(_SHARD).agg(F.sum("count").alias("n")), F.sum("n")
        )
        if n_erased:
            remaining = lookup_join(
                _read_shards(table, shards),
                keys,
                [_NORMALIZED_EMAIL],
                [LOAD_ORDER],
                "left_anti",
            )
            table.replace_partitions(shards.select(_SHARD), remaining)
    return n_erased or 0


def _read_shards(table: PartitionedTable, shards: DataFrame) -> DataFrame:
    """Read the given distinct shards and add the normalized email column."""
    # Dynamic partition pruning applies only if the other side of the join is filtered and broadcast.
    # The broadcast size is bounded by the number of partitions in the catalog.
    shard_ids = broadcast(shards.select(_SHARD).where(col(_SHARD) >= 0))
    return (
        table.read()
        .join(shard_ids, _SHARD, "left_semi")
        .withColumn(_NORMALIZED_EMAIL, normalize_email(KEY))
    )


def _shard_id(email: Column, n_shards: int) -> Column:
    return pmod(F.hash(email), lit(n_shards))


def _layout(table: PartitionedTable) -> str:
    return f"{table.path}/_layout.json"


def pseudonymous_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Publish a pseudonymized copy of the mart for analysts."""
    pseudonymized = pseudonymize(employee_mart(spark, data_dir), secret)
    return write_parquet(
        pseudonymized, output or make_scratch_path(spark, "pseudonymous")
    )


def reidentification_risk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Count the employees who could be re-identified in the pseudonymized mart, as a check before sharing it."""
    return count_reidentifiable(employee_mart(spark, data_dir), k)


def audit_sample(spark: SparkSession, data_dir: str, one_in: int = 20) -> DataFrame:
    """Draw a deterministic sample of the mart, stratified by department, for manual review."""
    return draw_audit_sample(employee_mart(spark, data_dir), one_in)


def erase_leavers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Delete former employees from working copies of the three sources, and list the remaining rows."""
    tables = Tables(spark, data_dir)
    output, database = output or make_scratch_path(
        spark, "copies"
    ), database or catalog.create_unique_database(spark)
    copies = {
        name: open_sharded_copy(
            tables.stored(name), f"{output}/{name}", database, name, rows_per_shard
        )
        for name in tables.sources
    }
    # The list of former employees is also personal data, so it is not retained after the run.
    with Scratch(spark, "leavers") as scratch:
        leaver_emails = scratch.keep(leavers(tables.changes))
        for table in copies.values():
            erase_by_email(table, leaver_emails)
    return union_all(
        table.scan().select(lit(name).alias("source_table"), LOAD_ORDER, KEY)
        for name, table in copies.items()
    )
