"""Scratch directories on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their lineage, gives the
optimizer accurate size statistics, and lets them survive executor loss.
"""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from plantilla.sources.storage import resolve_hadoop_path


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="plantilla-"))
    return context.getCheckpointDir()


def make_unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/plantilla/{make_unique_name(label)}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that a plan can reuse it without recomputation."""
    return _write_and_reload(df, make_scratch_path(df.sparkSession, label))


class Scratch:
    """Context manager that stores an iterative job's intermediate tables in a new directory, deleted on exit.

    Call :func:`materialize` inside the block on any result that must outlive it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = make_scratch_path(spark, label)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory, which is deleted on exit."""
        return f"{self._folder}/{make_unique_name('step')}"

    def keep(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, self.new_path())

    def keep_and_measure(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Materialize ``df`` with :meth:`keep` and return it along with the values of ``aggregates``."""
        # An Observation would avoid this extra job, but after using one, Spark 4.1 cannot send the session's fitted
        # models to tasks.
        materialized = self.keep(df)
        return materialized, list(materialized.agg(*aggregates).first())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        filesystem, scratch_path = resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(scratch_path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
