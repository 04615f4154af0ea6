"""Exact similarity joins that avoid all-pairs comparison."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plantilla.operators.ranking import top_per_group
from plantilla.operators.skew import lookup_join
from plantilla.workspace import Scratch, materialize

_SEGMENTS = 4
_SETS_PER_TILE = 256
_MAX_TILES = 1_024


def nearest_within_one_edit(queries: DataFrame, references: DataFrame) -> DataFrame:
    """For each ``text`` in ``queries``, return the lowest ``label`` among ``references`` within edit distance 1.

    An edit inserts, deletes or replaces one code point. Two strings match if and only if they share a prefix and
    suffix around a gap of at most one character. References are aggregated to one label per such pattern,
    so many similar strings produce no more join rows than a single one. Both inputs are read twice.
    """
    length = F.length("text")
    # An edit affects one segment of a reference string and leaves the others intact. Very few segments share their
    # surrounding prefix and suffix with a query string, and only those that do are expanded into patterns.
    segments = references.select("text", "label", inline(array(*_segments(length))))
    context_hashes = [
        segment["around"]
        for delta in (-1, 0, 1)
        for segment in _segments(length + delta)
    ]
    blocking_keys = queries.select(
        explode(array(*context_hashes)).alias("around")
    ).distinct()
    candidates = lookup_join(segments, blocking_keys, ["around"], ["text"], "left_semi")
    labels = (
        _generate_edit_patterns(candidates, col("start"), col("end"))
        .groupBy("hole", "rest")
        .agg(F.min("label").alias("label"))
    )
    matches = _generate_edit_patterns(queries.select("text"), lit(0), length).join(
        labels, ["hole", "rest"]
    )
    return matches.groupBy("text").agg(F.min("label").alias("label"))


def find_overlapping_sets(members: DataFrame, min_shared: int) -> DataFrame:
    """Find pairs ``set_a < set_b`` sharing at least ``min_shared`` members, with ``n_shared``, ``size_a`` and ``size_b``.

    ``members`` holds distinct ``(set, member)`` rows and is read several times. A self-join on every member would
    be quadratic for very frequent members, so prefix filtering excludes each set's ``min_shared - 1`` most frequent
    ones. Any qualifying pair still shares a remaining member, which makes it a candidate, and the excluded
    members are then checked individually. No pair is missed and every count is exact.
    """
    frequencies = members.groupBy("member").agg(count("*").alias("n_sets"))
    with Scratch(members.sparkSession, "overlaps") as scratch:
        with_frequency = scratch.keep(
            lookup_join(members, frequencies, ["member"], ["set"])
        )
        most_frequent = top_per_group(
            with_frequency, ["set"], [desc("n_sets"), "member"], min_shared - 1, "place"
        )
        sets = (
            members.groupBy("set")
            .agg(count("*").alias("size"))
            .where(col("size") >= min_shared)
            .join(
                most_frequent.groupBy("set").agg(
                    collect_list("member").alias("held_back")
                ),
                "set",
                "left",
            )
            .withColumn("held_back", coalesce("held_back", array()))
        )
        prefix_members = lookup_join(
            with_frequency.where("n_sets > 1"), sets, ["set"], ["member"]
        )
        prefix_members = prefix_members.where(
            ~array_contains("held_back", col("member"))
        )
        pairs = materialize(_generate_candidate_pairs(prefix_members), "pairs")

    # A member excluded from one set's prefix counts towards the overlap if the other set also contains it.
    probes = pairs.select(
        "*", explode_outer(array_union("held_back_a", "held_back_b")).alias("member")
    )
    other_set = when(
        array_contains("held_back_a", col("member")), col("set_b")
    ).otherwise(col("set_a"))
    member_lookup = members.withColumn("found", lit(True))
    checked = lookup_join(
        probes.withColumn("set", other_set),
        member_lookup,
        ["set", "member"],
        ["set_a", "set_b"],
        "left",
    )
    overlaps = checked.groupBy("set_a", "set_b", "size_a", "size_b").agg(
        (F.max("n_proposers") + count("found")).alias("n_shared")
    )
    return overlaps.where(col("n_shared") >= min_shared)


def _generate_candidate_pairs(prefix_members: DataFrame) -> DataFrame:
    """Pair sets that share a member. The self-join is tiled to distribute a frequent member's pairs across tasks."""
    n_tiles = least(ceil(col("n_sets") / _SETS_PER_TILE), lit(_MAX_TILES)).cast("int")

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = [
            col(name).alias(f"{name}_{suffix}") for name in ("set", "size", "held_back")
        ]
        return prefix_members.select("member", tile.alias("tile"), *suffixed_cols)

    left = build_join_side("a", pmod(F.hash("set"), n_tiles))
    right = build_join_side("b", explode(sequence(lit(0), n_tiles - 1)))
    set_attributes = [
        any_value(name).alias(name)
        for name in ("size_a", "size_b", "held_back_a", "held_back_b")
    ]
    pairs = left.join(right, ["member", "tile"]).where(col("set_a") < col("set_b"))
    return pairs.groupBy("set_a", "set_b").agg(
        count("*").alias("n_proposers"), *set_attributes
    )


def _segments(length: Column) -> list[Column]:
    """Split ``length`` characters into segments, each with a hash of the ``text`` prefix and suffix around it."""
    boundaries = [
        floor(length * index / _SEGMENTS).cast("int") for index in range(_SEGMENTS + 1)
    ]
    return [
        struct(
            start.alias("start"),
            end.alias("end"),
            xxhash64(
                length, start, F.left("text", start), F.right("text", length - end)
            ).alias("around"),
        )
        for start, end in pairwise(boundaries)
    ]


def _generate_edit_patterns(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """For each position ``hole`` in ``[start, end]``, emit the text with and without that character as ``rest``."""
    text, position = col("text"), col("hole")
    with_positions = df.select("*", explode(sequence(start, end)).alias("hole"))
    deletion_variant = concat(
        F.left(text, position), F.right(text, F.length(text) - position - 1)
    )
    return with_positions.select(
        "*", explode(array(text, deletion_variant)).alias("rest")
    )
