"""Publish the mart as Parquet partitioned by department, and query the published table."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from plantilla.operators.joins import union_all
from plantilla.operators.query import count_by, filter_equals, preview_matching
from plantilla.operators.shape import rename_columns
from plantilla.plans.mart import build_mart, employee_mart
from plantilla.rules import DEFAULT_RULES, Rules
from plantilla.schemas import (
    CSV_HEADERS,
    KEY,
    LOAD_ORDER,
    MART_COLUMNS,
    MART_PARTITION,
    REVIEW_COLUMNS,
    TOP_RATING,
    text_schema,
    typed_schema,
)
from plantilla.sources import catalog, jdbc, storage
from plantilla.sources.documents import Collection, scan_documents
from plantilla.sources.files import (
    scan_partitioned_parquet,
    write_parquet,
    write_partitioned_parquet,
)
from plantilla.sources.large_csv import MALFORMED_LINE, SOURCE_FILE
from plantilla.sources.partitioned import PartitionedTable
from plantilla.sources.tables import ASSIGNMENTS, EMPLOYEES, REVIEWS, Tables
from plantilla.workspace import Scratch, make_scratch_path

log = logging.getLogger(__name__)

MART_TABLE = "empleados_final"
MART_PROPERTIES = {"has_encrypted_data": "false"}


class MartTooSmallError(RuntimeError):
    """Raised when the new mart has far fewer rows than the published one, which suggests a broken source."""


@dataclass(frozen=True)
class MartJob:
    """Configuration for one run: the job name, three source locations and output path. All fields are required.

    Employees and assignments are catalog tables, typically backed by CSV files and a relational table. Reviews are
    a document :class:`~plantilla.sources.documents.Collection`.
    """

    job_name: str
    employees_database: str
    employees_table: str
    assignments_database: str
    assignments_table: str
    reviews_connection: str
    reviews_database: str
    reviews_collection: str
    output_path: str

    def __post_init__(self) -> None:
        if missing_fields := [
            field.name for field in fields(self) if not getattr(self, field.name)
        ]:
            raise ValueError(f"The job needs a value for {', '.join(missing_fields)}")


def register_location(
    spark: SparkSession,
    location: str,
    database: str,
    table: str,
    split_by: str | None = None,
    **dialect: str,
) -> None:
    """Register a source in the catalog: a CSV directory, read as strings, or the same-named table at a JDBC URL.

    JDBC reads are partitioned into equal ranges of ``split_by``, or of a column chosen at read time if it is omitted.
    ``dialect`` holds Spark CSV reader options, such as ``sep`` and ``encoding``.
    """
    if location.startswith("jdbc:"):
        jdbc.register_jdbc(spark, jdbc.Database(location), table, database, split_by)
    else:
        catalog.register_csv(
            spark,
            location,
            database,
            table,
            inferSchema="false",
            multiLine="true",
            **dialect,
        )


def read_sources(spark: SparkSession, job: MartJob) -> dict[str, DataFrame]:
    """Return the job's three raw sources, keyed by name. Review fields that the mart does not use are never read."""
    collection = Collection(
        job.reviews_connection, job.reviews_database, job.reviews_collection
    )
    return {
        EMPLOYEES: _scan_source(spark, job.employees_database, job.employees_table),
        ASSIGNMENTS: _scan_source(
            spark, job.assignments_database, job.assignments_table
        ),
        REVIEWS: scan_documents(
            spark, collection, text_schema(REVIEW_COLUMNS).add(LOAD_ORDER, "long")
        ),
    }


def report_malformed_lines(sources: Mapping[str, DataFrame], job: MartJob) -> int:
    """Write CSV records with the wrong number of fields to ``<output_path>/_quarantine/lines``; return their count."""
    rejected = [
        df.where(col(MALFORMED_LINE).isNotNull()).select(
            lit(name).alias("source"),
            col(SOURCE_FILE).alias("file"),
            col(MALFORMED_LINE).alias("line"),
            array(
                *map(catalog.quote, df.drop(MALFORMED_LINE, SOURCE_FILE).columns)
            ).alias("fields"),
        )
        for name, df in sources.items()
        if MALFORMED_LINE in df.columns
    ]
    path = f"{job.output_path}/_quarantine/lines"
    if count := write_parquet(union_all(rejected), path).count() if rejected else 0:
        log.warning(
            "%s: %d lines with a wrong number of fields were skipped and are in %s",
            job.job_name,
            count,
            path,
        )
    return count


def mart_schema(rules: Rules = DEFAULT_RULES) -> StructType:
    renames = rules.published_names
    base_schema = typed_schema(rules.mart_columns)
    return StructType(
        [
            StructField(renames.get(field.name, field.name), field.dataType)
            for field in base_schema
        ]
    )


def mart_table(
    spark: SparkSession,
    path: str | None = None,
    database: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> PartitionedTable:
    """The published mart at ``path``, known to SQL as ``<database>.empleados_final``. Both are new if not given."""
    path = path or make_scratch_path(spark, "mart")
    database = database or catalog.create_unique_database(spark)
    return PartitionedTable(
        spark,
        database,
        MART_TABLE,
        path,
        mart_schema(rules),
        MART_PARTITION,
        MART_PROPERTIES,
    )


def write_mart(mart: DataFrame, path: str) -> DataFrame:
    """Overwrite all output at ``path`` and return the mart as stored. An empty department becomes null."""
    write_partitioned_parquet(mart, path, [MART_PARTITION])
    return scan_partitioned_parquet(mart.sparkSession, path, mart.schema)


@contextmanager
def unless_shrunken(
    mart: DataFrame, path: str, min_share: float
) -> Iterator[DataFrame]:
    """Yield ``mart``, computed only once; raise if it has under ``min_share`` of the rows published at ``path``."""
    if not min_share or not storage.exists(mart.sparkSession, path):
        yield mart
        return
    with Scratch(mart.sparkSession, "candidate") as scratch:
        mart = scratch.keep(mart)
        n_new = mart.count()
        n_published = scan_partitioned_parquet(
            mart.sparkSession, path, mart.schema
        ).count()
        if n_new < min_share * n_published:
            raise MartTooSmallError(
                f"The new mart has {n_new} rows, and the one at {path} has {n_published}"
            )
        yield mart


def run_mart_job(
    spark: SparkSession,
    job: MartJob,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
    min_share: float = 0.0,
) -> DataFrame:
    """Read the sources, build the mart and overwrite the output; register the table in ``database`` if given.

    The existing output is preserved if the run fails, for example on missing columns or a row count below
    ``min_share`` of the published mart. If a source has no load order, column values break ties between rows with the
    same email, so reruns are deterministic.
    """
    log.info("%s: publishing the mart to %s", job.job_name, job.output_path)
    tiebreak_rules = replace(
        rules,
        load_order=(*rules.load_order, *[name for name in MART_COLUMNS if name != KEY]),
    )
    sources = read_sources(spark, job)
    new_mart = build_mart(*map(_normalize_source, sources.values()), tiebreak_rules)
    with unless_shrunken(new_mart, job.output_path, min_share) as mart:
        stored_mart = write_mart(mart, job.output_path)
    report_malformed_lines(sources, job)
    if database:
        mart_table(spark, job.output_path, database, rules).register()
    return stored_mart


def published_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> PartitionedTable:
    """Build, write and register the mart for a data directory."""
    mart = employee_mart(spark, data_dir)
    table = mart_table(spark, output, database)
    table.overwrite(mart)
    return table


def query_mart(spark: SparkSession, path: str, statement: str) -> DataFrame:
    """Run SQL against the mart at ``path``, exposed as the temporary view ``empleados_final``."""
    mart = scan_partitioned_parquet(spark, path, mart_schema())
    if mart.inputFiles():
        columns = spark.read.parquet(path).columns
        rules = Rules(
            drop_rating="rendimiento" not in columns,
            accented_tenure="antiguedad" not in columns,
        )
        mart = scan_partitioned_parquet(spark, path, mart_schema(rules))
    mart.createOrReplaceTempView(MART_TABLE)
    return spark.sql(statement)


def describe_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return one row per column of a catalog table, with its data type, partition flag and non-null count."""
    columns = spark.catalog.listColumns(table_name)
    column_stats = [
        struct(
            lit(column.name).alias("column_name"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            F.count(catalog.quote(column.name)).alias("n_filled"),
        )
        for column in columns
    ]
    return (
        spark.table(table_name)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def _scan_source(spark: SparkSession, database: str, table: str) -> DataFrame:
    entry = catalog.get_catalog_entry(spark, catalog.qualified_name(database, table))
    return (
        jdbc.scan_registered if entry.provider == "jdbc" else catalog.scan_as_written
    )(spark, entry)


def _normalize_source(source: DataFrame) -> DataFrame:
    """Drop malformed CSV records, map CSV headers to column names, and cast the load order to long."""
    if MALFORMED_LINE in source.columns:
        source = source.where(col(MALFORMED_LINE).isNull()).drop(
            MALFORMED_LINE, SOURCE_FILE
        )
    source = rename_columns(
        source,
        {
            header: name
            for name, header in CSV_HEADERS.items()
            if header in source.columns
        },
    )
    return (
        source.withColumn(LOAD_ORDER, col(LOAD_ORDER).try_cast("long"))
        if LOAD_ORDER in source.columns
        else source
    )


def publish_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full batch job on a data directory and return the mart as written."""
    tables = Tables(spark, data_dir)
    database = catalog.create_unique_database(spark)
    for name in (EMPLOYEES, ASSIGNMENTS):
        catalog.create_external_table(
            spark, database, name, tables.sources[name].schema, tables.path(name)
        )
    job = MartJob(
        job_name="publish_mart",
        employees_database=database,
        employees_table=EMPLOYEES,
        assignments_database=database,
        assignments_table=ASSIGNMENTS,
        reviews_connection=tables.data_dir,
        reviews_database=".",
        reviews_collection=f"{REVIEWS}.parquet",
        output_path=output or make_scratch_path(spark, "mart"),
    )
    return run_mart_job(spark, job, rules)


def mart_without_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the mart without ``rendimiento``, which is redundant with ``nivel_rendimiento``."""
    return publish_mart(spark, data_dir, output, Rules(drop_rating=True))


def publish_lasting_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    registry: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the mart with the accented tenure column name, persist its registration, and query it by name."""
    rules = Rules(accented_tenure=True)
    registry = registry or make_scratch_path(spark, "registry")
    table = mart_table(spark, output, database, rules)
    table.overwrite(build_mart(*Tables(spark, data_dir).sources.values(), rules))
    catalog.warn_if_temporary(spark, table.name)
    table.record(registry)

    restored_mart = spark.table(
        PartitionedTable.restore(spark, registry, table.database, MART_TABLE).name
    )
    (tenure_col,) = set(restored_mart.columns) - (set(MART_COLUMNS) - {"antiguedad"})
    return restored_mart.withColumnRenamed(tenure_col, "antiguedad").withColumn(
        "tenure_column", lit(tenure_col)
    )


def register_mart_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the stored mart as an external table and read it from the catalog, with the department column last."""
    return spark.table(published_mart(spark, data_dir, output, database).name)


def crawl_mart_output(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the stored mart with a schema inferred from its files, and describe the resulting table."""
    output = output or make_scratch_path(spark, "mart")
    stored_mart = write_mart(employee_mart(spark, data_dir), output)
    database = database or catalog.create_unique_database(spark)
    if stored_mart.inputFiles():
        return describe_table(
            spark, catalog.register_parquet(spark, output, database, MART_TABLE)
        )
    # An empty mart has no files to infer a schema from.
    table = mart_table(spark, output, database)
    table.register()
    return describe_table(spark, table.name)


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per department in the published table."""
    return count_by(
        published_mart(spark, data_dir).read(), [MART_PARTITION], "n_employees"
    )


def top_performers_preview(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the first ``n`` top-rated employees in the published table, ordered by email."""
    return preview_matching(
        published_mart(spark, data_dir).read(),
        "nivel_rendimiento",
        TOP_RATING,
        n,
        [KEY],
    )


def department_extract(
    spark: SparkSession, data_dir: str, department: str = "I+D/Calidad"
) -> DataFrame:
    """Read one department from the stored mart; partition pruning skips the other departments' files."""
    stored_mart = write_mart(
        employee_mart(spark, data_dir), make_scratch_path(spark, "mart")
    )
    return filter_equals(stored_mart, MART_PARTITION, department)
