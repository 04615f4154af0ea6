"""Parallel JDBC reads and idempotent loads into relational tables."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from plantilla.sources import catalog
from plantilla.sources.connections import Database, SqlColumn, SqlSession, connect
from plantilla.sources.key_ranges import equal_depth_ranges
from plantilla.workspace import (
    Scratch,
    make_scratch_path,
    is_local_mode,
    make_unique_name,
)

URL_CONF_KEY = "spark.plantilla.jdbc.url"

# Hash of each row's source file name, stored in tables that accept corrected files.
UPLOAD_KEY_COLUMN = "upload_key"

_FETCH_SIZE = "10000"
_GROUP_COLUMN = "file_group"
_RECEIVED_COLUMN = "received"
_SPLIT_PROPERTY = "plantilla.split_by"
_RANGE_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound", "numpartitions")
_MAX_COMMIT_ATTEMPTS = 4


def get_default_database(spark: SparkSession) -> Database:
    """Return the database set in ``spark.plantilla.jdbc.url``, falling back to a new embedded one in local mode."""
    if url := spark.conf.get(URL_CONF_KEY, None):
        return Database(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {URL_CONF_KEY}: executors cannot share an embedded database"
        )
    derby_dir = make_scratch_path(spark, "derby").removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:{derby_dir};create=true")


def scan_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str | None = None,
    indexed: bool = True,
) -> DataFrame:
    """Read a full table in parallel. Every row, including those with a null key, falls in exactly one partition.

    Partitions come from :func:`~plantilla.sources.key_ranges.equal_depth_ranges`, which makes the database sort the key
    unless it is indexed. To avoid that sort, pass ``indexed=False`` with an integer ``split_by``. The table is then
    partitioned by modulo, which is balanced only if the key is not skewed.
    """
    with connect(spark, database) as session:
        if indexed or split_by is None:
            predicates = equal_depth_ranges(session, database, table, split_by)
        else:
            column = session.quote(split_by)
            n_partitions = database.connections
            predicates = [
                *(
                    f"ABS(MOD({column}, {n_partitions})) = {i}"
                    for i in range(n_partitions)
                ),
                f"{column} IS NULL",
            ]
    return spark.read.jdbc(
        database.url,
        table,
        predicates=predicates,
        properties=_build_read_options(database),
    )


def register_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    catalog_database: str,
    split_by: str | None = None,
    **options: str,
) -> str:
    """Register a JDBC table under the same name in the Spark catalog and return its catalog name.

    Spark SQL reads it in equal-width ranges if ``split_by`` is an integer column; :func:`scan_registered` balances
    partitions for any table. The catalog stores connection properties, so keep passwords in the database client config.
    """
    options = {
        "url": database.url,
        "dbtable": table,
        **_build_read_options(database),
        **options,
    }
    options["numPartitions"] = str(database.connections)
    with connect(spark, database) as session:
        for column in session.sortable_columns(table):
            if column.name == split_by and column.is_integer:
                ((lower_bound, upper_bound),) = session.fetch(
                    f"SELECT MIN({column.quoted}), MAX({column.quoted}) FROM {table}"
                )
                options |= {
                    "partitionColumn": split_by,
                    "lowerBound": lower_bound or "0",
                    "upperBound": upper_bound or "0",
                }
    properties = {_SPLIT_PROPERTY: split_by} if split_by else None
    return catalog.register_source(
        spark, catalog_database, table, "jdbc", options, properties
    )


def scan_registered(spark: SparkSession, entry: catalog.CatalogEntry) -> DataFrame:
    """Read a registered JDBC table with :func:`scan_jdbc`, computing partition ranges from its current data."""
    options = {name.lower(): value for name, value in entry.options.items()}
    if "dbtable" not in options:
        return spark.table(entry.name)
    reserved_options = ("url", "dbtable", *_RANGE_OPTIONS)
    properties = {
        name: value
        for name, value in entry.options.items()
        if name.lower() not in reserved_options
    }
    database = Database(
        options["url"],
        properties,
        int(options.get("numpartitions", Database.connections)),
    )
    return scan_jdbc(
        spark, database, options["dbtable"], entry.properties.get(_SPLIT_PROPERTY)
    )


def write_jdbc(
    rows: DataFrame, database: Database, table: str, mode: str = "errorifexists"
) -> None:
    """Insert ``rows`` in parallel, one transaction per task. Use :func:`load_new_files` for idempotent retries."""
    write_options = {
        "batchsize": _FETCH_SIZE,
        "numPartitions": str(database.connections),
    }
    rows.write.jdbc(database.url, table, mode, {**write_options, **database.properties})


def constraint_violation(columns: Sequence[SqlColumn]) -> Column:
    """Return a row's first constraint violation, such as ``rol_missing`` or ``email_too_long``, or null if valid."""
    null_checks = [when(col(name).isNull(), f"{name}_missing") for name, _ in columns]
    length_checks = [
        when(length(name) > limit, f"{name}_too_long")
        for name, limit in columns
        if limit is not None
    ]
    return coalesce(*null_checks, *length_checks)


def load_new_files(
    records: DataFrame,
    database: Database,
    table: str,
    columns: Sequence[SqlColumn],
    lineage_cols: tuple[str, str],
) -> None:
    """Insert records from files that have not been loaded yet, creating the table if it does not exist.

    ``lineage_cols`` names two integer columns: the source file ID and the record's position in that file. Tasks write
    to a staging table, where retries may leave duplicates. Concurrent transactions then each insert the deduplicated
    records of one group of files and log those files in ``<table>_files``. An interrupted load therefore commits only
    whole files, which the next run skips.
    """
    spark = records.sparkSession
    ledger = f"{table}_files"
    types = _get_column_types(database, columns)
    with connect(spark, database) as session:
        file_col = session.quote(lineage_cols[0])
        target_cols = ", ".join(map(session.quote, types))
        session.create_if_absent(table, _build_column_ddl(session, types))
        session.create_if_absent(ledger, f"{file_col} BIGINT NOT NULL PRIMARY KEY")
    new_df = records.join(
        scan_jdbc(spark, database, ledger), lineage_cols[0], "left_anti"
    )
    new_df = new_df.withColumn(
        _GROUP_COLUMN,
        pmod(
            F.hash(lineage_cols[0]), lit(_count_commit_groups(new_df.count(), database))
        ),
    )
    group_sizes = dict(new_df.groupBy(_GROUP_COLUMN).count().collect())

    with _staging_table(
        new_df,
        database,
        dict.fromkeys(lineage_cols, "BIGINT") | types,
        len(group_sizes),
    ) as staging:

        def commit_group(session: SqlSession, group: int) -> None:
            session.transaction(
                f"INSERT INTO {table} ({target_cols}) SELECT {target_cols} FROM {_build_dedup_sql(session, staging, group, group_sizes[group])}",
                f"INSERT INTO {ledger} SELECT DISTINCT {file_col} FROM {_build_group_source_sql(session, staging, group)}",
            )

        _commit_groups(
            spark, database, commit_group, sorted(group_sizes), database.connections
        )


def load_latest_versions(
    records: DataFrame,
    versions: DataFrame,
    database: Database,
    table: str,
    columns: Sequence[SqlColumn],
    lineage_cols: tuple[str, str],
) -> None:
    """Load records like :func:`load_new_files`, keeping only the most recently received version of each file name.

    ``versions`` lists the ID, name and received timestamp of every incoming file, including those with no records. A
    correction deletes the previous version's rows and inserts its own in one transaction, so readers see one version or
    the other. Redelivered older versions are ignored. An extra ``upload_key`` column identifies the rows to replace, and
    ``<table>_versions`` tracks the loaded version of each file name.
    """
    spark = records.sparkSession
    ledger = f"{table}_versions"
    types = _get_column_types(database, columns) | {UPLOAD_KEY_COLUMN: "BIGINT"}
    ledger_types = dict.fromkeys(
        (UPLOAD_KEY_COLUMN, _RECEIVED_COLUMN, lineage_cols[0]), "BIGINT"
    )
    with connect(spark, database) as session:
        upload_key, (target_cols, ledger_cols) = session.quote(UPLOAD_KEY_COLUMN), (
            ", ".join(map(session.quote, cols)) for cols in (types, ledger_types)
        )
        index_ddl = (
            f"CREATE INDEX {make_unique_name('uploads')} ON {table} ({upload_key})"
        )
        session.create_if_absent(table, _build_column_ddl(session, types), index_ddl)
        if not session.can_select(upload_key, table):
            raise ValueError(
                f"{table} does not record the file of each row; load corrections into a new table"
            )
        session.create_if_absent(
            ledger,
            f"{_build_column_ddl(session, ledger_types)}, PRIMARY KEY ({upload_key})",
        )

    with Scratch(spark, "versions") as scratch:
        pending_df = scratch.keep(
            _find_pending_versions(
                versions, scan_jdbc(spark, database, ledger), lineage_cols[0]
            )
        )
        # Corrections are committed in separate groups, identified by negative IDs.
        group_id = pmod(
            UPLOAD_KEY_COLUMN,
            lit(
                _count_commit_groups(
                    records.join(pending_df, lineage_cols[0], "left_semi").count(),
                    database,
                )
            ),
        )
        pending_df = pending_df.withColumn(
            _GROUP_COLUMN,
            when(col("corrects"), -1 - group_id).otherwise(group_id).cast("int"),
        )
        new_df = records.select(
            *lineage_cols, *(column.name for column in columns)
        ).join(pending_df, lineage_cols[0])
        group_sizes = dict.fromkeys(
            (
                group
                for (group,) in pending_df.select(_GROUP_COLUMN).distinct().collect()
            ),
            0,
        )
        group_sizes |= dict(new_df.groupBy(_GROUP_COLUMN).count().collect())
        with (
            _staging_table(
                new_df,
                database,
                dict.fromkeys(lineage_cols, "BIGINT") | types,
                len(group_sizes),
            ) as staging,
            _staging_table(
                pending_df, database, ledger_types, len(group_sizes)
            ) as versions_staging,
        ):

            def commit_group(session: SqlSession, group: int) -> None:
                versions_source = _build_group_source_sql(
                    session, versions_staging, group
                )
                superseded_filter = f"WHERE {upload_key} IN (SELECT {upload_key} FROM {versions_source})"
                session.transaction(
                    *(
                        f"DELETE FROM {name} {superseded_filter}"
                        for name in (table, ledger)
                        if group < 0
                    ),
                    f"INSERT INTO {table} ({target_cols}) SELECT {target_cols} FROM {_build_dedup_sql(session, staging, group, group_sizes[group])}",
                    f"INSERT INTO {ledger} ({ledger_cols}) SELECT DISTINCT {ledger_cols} FROM {versions_source}",
                )

            _commit_groups(
                spark,
                database,
                commit_group,
                [group for group in group_sizes if group >= 0],
                database.connections,
            )
            # Commit corrections serially: deletes take index range locks and would mostly block each other.
            _commit_groups(
                spark,
                database,
                commit_group,
                [group for group in group_sizes if group < 0],
                1,
            )


def _build_read_options(database: Database) -> dict[str, str]:
    return {"fetchsize": _FETCH_SIZE, **database.properties}


def _get_column_types(
    database: Database, columns: Sequence[SqlColumn]
) -> dict[str, str]:
    return {column.name: database.column_type(column) for column in columns}


def _build_column_ddl(session: SqlSession, types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{session.quote(name)} {sql_type} NOT NULL" for name, sql_type in types.items()
    )


def _count_commit_groups(n_rows: int, database: Database) -> int:
    return max(1, math.ceil(n_rows / database.rows_per_commit))


def _find_pending_versions(
    versions: DataFrame, ledger_df: DataFrame, file_col: str
) -> DataFrame:
    """Return each file name's latest version, unless already loaded or superseded. ``corrects`` flags replacements."""
    incoming_df = versions.toDF(file_col, "name", "time")
    version = struct(
        expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', time) AS {_RECEIVED_COLUMN}"
        ),
        file_col,
    )
    latest_df = incoming_df.groupBy(xxhash64("name").alias(UPLOAD_KEY_COLUMN)).agg(
        F.max(version).alias("offered")
    )
    joined_df = latest_df.join(
        ledger_df.select(
            UPLOAD_KEY_COLUMN, struct(_RECEIVED_COLUMN, file_col).alias("held")
        ),
        UPLOAD_KEY_COLUMN,
        "left",
    )
    is_pending = isnull("held") | (
        (col("offered") > col("held"))
        & (col("offered")[file_col] != col("held")[file_col])
    )
    return joined_df.where(is_pending).select(
        UPLOAD_KEY_COLUMN, "offered.*", isnotnull("held").alias("corrects")
    )


@contextmanager
def _staging_table(
    rows: DataFrame, database: Database, types: Mapping[str, str], n_groups: int
) -> Iterator[str]:
    """Stage each row's commit group and the columns in ``types``. Yield the table name and drop the table on exit."""
    spark = rows.sparkSession
    staging = make_unique_name("staging")
    types = {_GROUP_COLUMN: "INT", **types}
    with connect(spark, database) as session:
        session.transaction(
            f"CREATE TABLE {staging} ({_build_column_ddl(session, types)})"
        )
    try:
        write_jdbc(rows.select(*types), database, staging, "append")
        if n_groups > 1:
            with connect(spark, database) as session:
                session.transaction(
                    f"CREATE INDEX {staging}_groups ON {staging} ({session.quote(_GROUP_COLUMN)})"
                )
        yield staging
    finally:
        with connect(spark, database) as session:
            session.transaction(f"DROP TABLE {staging}")


def _build_group_source_sql(session: SqlSession, staging: str, group: int) -> str:
    return f"{staging} WHERE {session.quote(_GROUP_COLUMN)} = {group}"


def _build_dedup_sql(
    session: SqlSession, staging: str, group: int, expected_count: int
) -> str:
    """Build a deduplicated SQL source for a group. DISTINCT is slow, so it is used only on a row count mismatch."""
    source_sql = _build_group_source_sql(session, staging, group)
    return (
        source_sql
        if session.count(source_sql) == expected_count
        else f"(SELECT DISTINCT * FROM {source_sql}) staged"
    )


def _commit_groups(
    spark: SparkSession,
    database: Database,
    commit: Callable[[SqlSession, int], None],
    groups: list[int],
    max_workers: int,
) -> None:
    """Commit each group on its own connection, retrying if the database rolls it back (e.g. after a deadlock)."""

    def commit_with_retry(group: int) -> None:
        for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
            try:
                with connect(spark, database) as session:
                    return commit(session, group)
            except Py4JJavaError as error:
                if not (attempts_left and _is_rollback_error(error)):
                    raise

    with ThreadPoolExecutor(max_workers) as pool:
        list(pool.map(commit_with_retry, groups))


def _is_rollback_error(error: Py4JJavaError) -> bool:
    """Check whether the error has SQLSTATE class 40, the standard class for transaction rollbacks."""
    cause = error.java_exception
    return "getSQLState" in dir(cause) and (cause.getSQLState() or "").startswith("40")
