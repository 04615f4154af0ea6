"""A staged commit protocol that overwrites an output directory without losing data if a run fails or is interrupted.

The new output is first written in full to a sibling ``_<name>.staging`` directory. The existing output stays readable
meanwhile and is unchanged if the write fails. To commit, Spark overwrites the output with an empty table and the
staged files are renamed into it. No data is written twice, so the commit is fast regardless of table size.

Each step writes a marker file. If a commit is interrupted, :func:`committed_folders` still finds every file of the new
output, and :func:`finish_commit` or the next write completes it. Each output supports a single writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from plantilla.sources import storage
from plantilla.workspace import make_unique_name

_OVERWRITTEN = "_OVERWRITTEN"
_COMMITTED = "_COMMITTED"


def replace_output(
    spark: SparkSession, path: str, output_glob: str, write_fn: Callable[[str], None]
) -> None:
    """Replace ``path`` with the output of ``write_fn``, which is given a new directory and may read from ``path``.

    Refuses to overwrite a directory containing entries that do not match ``output_glob``.
    """
    finish_commit(spark, path)
    storage.require_safe_overwrite(spark, path, output_glob)
    if not storage.exists(spark, path):
        write_fn(path)
        return
    filesystem, staging_root = storage.resolve_hadoop_path(
        spark, _staging_path(spark, path)
    )
    is_new_root = not filesystem.exists(staging_root)
    stage_dir = f"{staging_root.toString()}/{make_unique_name('run')}"

    def clean_up_staging() -> None:
        filesystem.delete(storage.resolve_hadoop_path(spark, stage_dir)[1], True)
        if (
            is_new_root
            and filesystem.exists(staging_root)
            and not len(filesystem.listStatus(staging_root))
        ):
            filesystem.delete(staging_root, False)

    try:
        write_fn(stage_dir)
    except BaseException:
        clean_up_staging()
        raise
    storage.mark_complete(spark, stage_dir)
    finish_commit(spark, path)
    clean_up_staging()


def finish_commit(spark: SparkSession, path: str) -> bool:
    """Finish committing a fully staged output, and return whether one was pending."""
    if not (stage_dir := _find_pending_stage(spark, path)):
        return False
    if not storage.exists(spark, f"{stage_dir}/{_OVERWRITTEN}"):
        # An empty partitioned write produces no data files that could mix with the staged ones.
        writer = spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            path
        )
        storage.touch(spark, f"{stage_dir}/{_OVERWRITTEN}")
    storage.move_data(spark, stage_dir, path)
    storage.touch(spark, f"{stage_dir}/{_COMMITTED}")
    spark.catalog.refreshByPath(path)
    return True


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the directories holding the latest complete output: just ``path`` unless a commit was interrupted."""
    if not (stage_dir := _find_pending_stage(spark, path)):
        return [path]
    return (
        [stage_dir, path]
        if storage.exists(spark, f"{stage_dir}/{_OVERWRITTEN}")
        else [stage_dir]
    )


def _staging_path(spark: SparkSession, path: str) -> str:
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    return f"{parent}/_{name}.staging"


def _find_pending_stage(spark: SparkSession, path: str) -> str | None:
    staging_root = _staging_path(spark, path)
    stage_dirs = (
        f"{staging_root}/{name}"
        for name in storage.list_entry_names(spark, staging_root)
    )
    completed = (
        stage_dir for stage_dir in stage_dirs if storage.is_complete(spark, stage_dir)
    )
    return next(
        (
            stage_dir
            for stage_dir in completed
            if not storage.exists(spark, f"{stage_dir}/{_COMMITTED}")
        ),
        None,
    )
