"""Streaming sources for stored tables and landing folders."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from plantilla.sources import storage
from plantilla.sources.tables import COLUMNS, Tables

DEFAULT_BATCHES = 3

_MAX_BATCH_BYTES = 8 << 30
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def replay_table(
    tables: Tables, name: str, folder: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay a raw table's current rows as a stream of roughly ``batches`` micro-batches, for a backfill.

    Each batch reads at least one whole file and is otherwise capped at 8 GiB. A table with enough files is streamed
    in place. A table with too few is rewritten as smaller files under ``folder``, as are any new files that later
    runs discover.
    """
    spark = tables.spark
    df = tables.table(name)
    path = tables.path(name)
    files = df.inputFiles()
    manifest_path = f"{folder}/input/{name}.json"
    if not (manifest := storage.read_metadata(spark, manifest_path)):
        manifest = {
            "in_place": storage.is_folder(spark, path) and len(files) >= batches,
            "deliveries": [],
        }
        storage.write_metadata(spark, manifest_path, manifest)
    if not manifest["in_place"]:
        path = f"{folder}/input/{name}"
        if pending := sorted(set(files).difference(*manifest["deliveries"])):
            new_df = spark.read.schema(df.schema).parquet(*map(unquote, pending))
            writer = new_df.write.option(
                "maxRecordsPerFile", math.ceil(new_df.count() / batches)
            ).mode("overwrite")
            writer.parquet(f"{path}/delivery_{len(manifest['deliveries'])}")
            storage.write_metadata(
                spark,
                manifest_path,
                {**manifest, "deliveries": [*manifest["deliveries"], pending]},
            )
    max_bytes = min(
        max(1, storage.size_in_bytes(spark, path) // batches), _MAX_BATCH_BYTES
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, recursiveFileLookup=not manifest["in_place"]
    )
    return reader.schema(df.schema).parquet(path).select(*COLUMNS[name])


def watch_landing_folder(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the path (``ruta``) of each file that lands under ``path``. Spark processes each path only once.

    The stream does not read file contents, because the ``binaryFile`` source reads each file in a single task and
    rejects files over 2 GB. Jobs read each batch's files with :func:`~plantilla.sources.landing.with_csv_contents`.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(path)
    return files.selectExpr("path AS ruta")
