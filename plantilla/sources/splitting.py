"""Parallel record splitting for large text files whose records may contain the separator.

A task that starts mid-file does not know its quote state or nesting depth, so it speculatively evaluates both quote
states, as parallel parsers do (Ge et al., 2019; Langdale and Lemire, 2019):

1. Tasks read byte ranges (*blocks*) and split them into *tokens* at every separator.
2. A prefix scan within each block computes every token's quote state and depth for both possible initial states.
3. The same scan over one summary row per block resolves each block's actual initial state.
4. A token that starts and ends at the top level is a complete record. Only the rest are merged, grouped by record.

The text is shuffled once, by block, and materialized. Each record must fit in one task, but a whole file need not.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from plantilla.session import temporary_settings
from plantilla.sources import storage
from plantilla.workspace import Scratch, materialize

PLACE = ("file", "block", "row")

# In these encodings an ASCII byte is never part of a multibyte character, so files can be split before decoding.
UTF_8 = "utf-8"
ENCODINGS = (UTF_8, "iso-8859-1")

_BLOCK_KEYS = ["file", "block"]
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_BYTES_KEY = "spark.sql.files.openCostInBytes"
# Each block is sorted in one task, using several times its size in memory, and a task may receive multiple blocks.
_MAX_BLOCK_BYTES = 32 << 20
_BYTE_ORDER_MARK_SIZE = 3
_QUOTE_STATES = _OUTSIDE, _INSIDE = 0, 1


class Syntax(NamedTuple):
    """A format's quoting and nesting rules, defined for a token that starts outside double quotes, plus its separator.

    ``outline`` extracts a token's structural characters. From those, ``ends_quoted`` checks whether a quote is still
    open at the separator and ``nesting`` computes the change in depth. ``encoding`` must be one of :data:`ENCODINGS`.
    """

    separator: str
    ends_quoted: Callable[[Column], Column]
    nesting: Callable[[Column], Column] = lambda outline: lit(0)
    outline: Callable[[Column], Column] = lambda token: token
    encoding: str = UTF_8


def get_large_file_threshold(spark: SparkSession, path: str) -> int | None:
    """Return the split size in bytes Spark would use if the files were splittable, or None if no file exceeds it."""
    files_df = spark.read.format("binaryFile").load(path)
    max_file_bytes, total_bytes = files_df.agg(F.max("length"), F.sum("length")).first()
    bytes_per_core = max(
        _get_conf_bytes(spark, _OPEN_COST_BYTES_KEY),
        (total_bytes or 0) // spark.sparkContext.defaultParallelism,
    )
    max_split_bytes = min(
        _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY), bytes_per_core
    )
    return max_split_bytes if (max_file_bytes or 0) > max_split_bytes else None


def read_tokens(
    spark: SparkSession,
    path: str,
    syntax: Syntax,
    above_bytes: int = 0,
    max_bytes: int | None = None,
    **options: bool,
) -> DataFrame:
    """Read the ``text`` between separators from files within the size bounds. ``block`` and ``row`` give its order."""
    if syntax.encoding not in ENCODINGS:
        raise ValueError(
            f"Files in {syntax.encoding} cannot be split, only those in {' or '.join(ENCODINGS)}"
        )
    tokens = spark.read.text(path, lineSep=syntax.separator, **options)
    raw = col("value")
    file_size = col("_metadata.file_size")
    in_size_range = (
        file_size > above_bytes
        if max_bytes is None
        else file_size.between(above_bytes + 1, max_bytes)
    )
    return tokens.where(in_size_range).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        file_size.alias("file_size"),
        (octet_length(raw) + 1).alias("bytes"),
        (
            raw
            if syntax.encoding == UTF_8
            else decode(raw.cast("binary"), syntax.encoding)
        ).alias("text"),
    )


def split_records(
    spark: SparkSession,
    path: str,
    syntax: Syntax,
    above_bytes: int = 0,
    readers: int | None = None,
    scratch: Scratch | None = None,
    **options: bool,
) -> DataFrame:
    """Return each record's ``text``, without the trailing separator, and its starting ``file``, ``block`` and ``row``.

    ``is_first`` flags a file's first record and ``is_tail`` flags any content after its last separator. ``readers`` sets
    the minimum number of read tasks, regardless of input size. Tokens are materialized; pass ``scratch`` to store them
    there if the result is not needed after it closes. ``options`` are passed to Spark's text reader.
    """
    block_bytes = min(
        _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY), _MAX_BLOCK_BYTES
    )
    if readers:
        block_bytes = min(
            block_bytes, max(1, storage.size_in_bytes(spark, path) // readers)
        )
    with temporary_settings(spark, {_MAX_PARTITION_BYTES_KEY: str(block_bytes)}):
        tokens = _scan_blocks(
            read_tokens(spark, path, syntax, above_bytes, **options), syntax
        )
        tokens = scratch.keep(tokens) if scratch else materialize(tokens, "tokens")
    blocks = _resolve_block_states(tokens)
    blocks = scratch.keep(blocks) if scratch else materialize(blocks, "blocks")

    def is_top_level(suffix: str) -> Column:
        quote_state, depth = (
            _select_by_quote_state(f"{name}_{suffix}", col("entry"))
            for name in ("quoted", "depth")
        )
        return (quote_state == _OUTSIDE) & (col("entry_depth") + depth <= 0)

    tokens = tokens.join(blocks, _BLOCK_KEYS).select(
        *PLACE,
        "text",
        col("row").eqNullSafe(col("first_row")).alias("is_first"),
        col("row").eqNullSafe(col("tail_row")).alias("is_tail"),
        is_top_level("before").alias("starts"),
        is_top_level("after").alias("ends"),
    )
    is_complete = col("starts") & col("ends")
    return (
        tokens.where(is_complete)
        .drop("starts", "ends")
        .unionByName(_merge_fragments(tokens.where(~is_complete), syntax.separator))
    )


def number_records(records: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number per file to rows from :func:`split_records`, sorting each block independently."""
    block_counts = records.groupBy(*_BLOCK_KEYS).count()
    offsets = block_counts.select(
        *_BLOCK_KEYS,
        (F.sum("count").over(_file_window()) - col("count")).alias(output_col),
    )
    return records.join(offsets, _BLOCK_KEYS).withColumn(
        output_col, col(output_col) + row_number().over(_block_window())
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEYS).orderBy("row")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("block")


def _select_by_quote_state(prefix: str, state: Column) -> Column:
    return when(state == _INSIDE, col(f"{prefix}{_INSIDE}")).otherwise(
        col(f"{prefix}{_OUTSIDE}")
    )


def _scan(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Run a prefix scan over transitions that map quote state ``s`` to ``quoted<s>`` and change depth by ``depth<s>``.

    Those columns are replaced by ``quoted_before<s>``, ``quoted_after<s>``, ``depth_before<s>`` and ``depth_after<s>``,
    where ``s`` is the state before the first transition. A transition either preserves, flips or unconditionally sets
    the state, so the state at any row follows from the last value set and the number of flips since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside, from_inside = (col(f"quoted{state}") for state in _QUOTE_STATES)
    transitions = transitions.withColumn(
        "flips", count_if(from_outside > from_inside).over(running_window)
    )
    last_set = last(
        when(from_outside == from_inside, from_outside + col("flips")), True
    ).over(running_window)
    transitions = transitions.withColumn("last_set", last_set)
    for name, build_expr in (
        ("quoted_after", lambda s: (coalesce("last_set", lit(s)) + col("flips")) % 2),
        ("quoted_before", lambda s: lag(f"quoted_after{s}", 1, s).over(window)),
        (
            "depth_after",
            lambda s: F.sum(
                _select_by_quote_state("depth", col(f"quoted_before{s}"))
            ).over(running_window),
        ),
        (
            "depth_before",
            lambda s: col(f"depth_after{s}")
            - _select_by_quote_state("depth", col(f"quoted_before{s}")),
        ),
    ):
        transitions = transitions.withColumns(
            {f"{name}{state}": build_expr(state) for state in _QUOTE_STATES}
        )
    return transitions.drop(
        "flips",
        "last_set",
        *(f"{name}{state}" for name in ("quoted", "depth") for state in _QUOTE_STATES),
    )


def _scan_blocks(tokens: DataFrame, syntax: Syntax) -> DataFrame:
    """Scan each block for both initial quote states, prepending a quote to simulate a token starting inside quotes."""
    tokens = tokens.withColumn("outline", syntax.outline(col("text")))
    for state, outline in zip(
        _QUOTE_STATES, (col("outline"), concat(lit('"'), "outline"))
    ):
        transition_cols = {
            f"quoted{state}": syntax.ends_quoted(outline).cast("int"),
            f"depth{state}": syntax.nesting(outline),
        }
        tokens = tokens.withColumns(transition_cols)
    return _scan(tokens.drop("outline"), _block_window())


def _resolve_block_states(tokens: DataFrame) -> DataFrame:
    """Resolve each block's actual ``entry`` state and ``entry_depth``, and locate each file's first and tail rows."""
    state_fields = [
        (name, state) for name in ("quoted", "depth") for state in _QUOTE_STATES
    ]
    blocks = tokens.groupBy(*_BLOCK_KEYS, "file_size").agg(
        *(
            max_by(f"{name}_after{state}", "row").alias(f"{name}{state}")
            for name, state in state_fields
        ),
        F.min("row").alias("first_row"),
        F.max("row").alias("last_row"),
        F.sum("bytes").alias("bytes"),
    )
    # Each token's byte count includes a separator, so the total matches the file size only if the file ends with one.
    excess_bytes = F.sum("bytes").over(_file_window()) - col("file_size")
    has_tail = lead("block").over(_file_window()).isNull() & ~excess_bytes.isin(
        0, -_BYTE_ORDER_MARK_SIZE
    )
    return _scan(blocks, _file_window()).select(
        *_BLOCK_KEYS,
        col(f"quoted_before{_OUTSIDE}").alias("entry"),
        col(f"depth_before{_OUTSIDE}").alias("entry_depth"),
        when(lag("block").over(_file_window()).isNull(), col("first_row")).alias(
            "first_row"
        ),
        when(has_tail, col("last_row")).alias("tail_row"),
    )


def _merge_fragments(fragments: DataFrame, separator: str) -> DataFrame:
    """Reassemble records that contain a separator, assigning each fragment to the last record start at or before it."""
    fragments = fragments.withColumn(
        "start", when(col("starts"), struct("block", "row"))
    )
    preceding_window = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    last_starts = fragments.groupBy(*_BLOCK_KEYS).agg(F.max("start").alias("start"))
    last_starts = last_starts.select(
        *_BLOCK_KEYS, F.max("start").over(preceding_window).alias("carried")
    )
    record_start = coalesce(F.max("start").over(_block_window()), "carried")
    sorted_texts = sort_array(collect_list(struct("block", "row", "text")))["text"]
    records = (
        fragments.join(last_starts, _BLOCK_KEYS)
        .withColumn("start", record_start)
        .groupBy("file", "start")
    )
    flag_aggs = [bool_or(name).alias(name) for name in ("is_first", "is_tail")]
    return (
        records.agg(array_join(sorted_texts, separator).alias("text"), *flag_aggs)
        .select("*", "start.*")
        .drop("start")
    )
