"""Test the DataFrame operators, mostly against brute-force results on random data with one hot key."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from plantilla.operators import clean, shape
from plantilla.operators.columns import MissingColumnsError
from plantilla.operators.histograms import gini, histogram, quantile
from plantilla.operators.joins import join_null_safe
from plantilla.operators.query import preview_matching
from plantilla.operators.ranking import add_global_row_number
from plantilla.operators.similarity import (
    nearest_within_one_edit,
    find_overlapping_sets,
)
from plantilla.operators.skew import ROWS_PER_SPLIT_SETTING, SALT, HotKeys, lookup_join
from plantilla.operators.timelines import TIME_BUCKET, Timeline
from plantilla.rules import DEFAULT_RULES
from tests.helpers import assert_same_rows, collect_sorted, settings


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{rng.randrange(150)}" for _ in range(340)]
    return spark.createDataFrame(list(enumerate(keys)), "id long, key string")


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_without_ordering_keeps_lowest_values(spark, partitions):
    df = spark.createDataFrame(
        [("a", None), ("a", 2), ("a", 1), (None, 5), (None, 4)], "key string, value int"
    )
    assert collect_sorted(clean.dedup_by_key(df.repartition(partitions), ["key"])) == [
        ("a", 1),
        (None, 4),
    ]


def test_int_overflow_casts_to_null_and_missing_columns_are_skipped(spark):
    df = spark.createDataFrame(
        [(4_294_997_296, 12.9, "x")], "big long, real double, other string"
    )
    assert collect_sorted(clean.cast_int_if_present(df, ["big", "real", "absent"])) == [
        (None, 12, "x")
    ]
    assert clean.filter_range_if_present(df, "absent", 0, 1).count() == 1


def test_filter_positive_keeps_only_positive_values(spark):
    assert collect_sorted(
        clean.filter_positive(
            spark.createDataFrame([(-1,), (0,), (1,), (None,)], "n int"), "n"
        )
    ) == [(1,)]


def test_middle_salary_band_bounds_are_inclusive(spark):
    df = spark.createDataFrame(
        [(29_999,), (30_000,), (45_000,), (45_001,), (None,)], "n int"
    )
    banded_df = shape.band_column(df, "n", "band", DEFAULT_RULES.salary_bands, "Alto")
    assert [row.band for row in banded_df.collect()] == [
        "Bajo",
        "Medio",
        "Medio",
        "Alto",
        "Alto",
    ]


@pytest.mark.parametrize(
    "operator", [shape.drop_columns, shape.project_columns, shape.rename_columns]
)
def test_missing_column_raises_error(spark, operator):
    with pytest.raises(MissingColumnsError, match="idd"):
        operator(spark.range(1), {"idd": "other"})


def test_ordered_preview_returns_first_matches(spark):
    df = spark.range(30).withColumn("odd", col("id") % 2).repartition(5)
    assert [
        row.id for row in preview_matching(df, "odd", 1, 10, ["id"]).collect()
    ] == list(range(1, 20, 2))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, as_on_a_cluster, skewed, how, nulls_match
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("unused", 5)],
        "key string, value int",
    )
    unsalted_df = (
        join_null_safe(skewed, lookup_df, ["key"], how)
        if nulls_match
        else skewed.join(lookup_df, "key", how)
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], ["id"], how, nulls_match)
    assert_same_rows(
        salted_df.select(*unsalted_df.columns).collect(), unsalted_df.collect()
    )


def test_salted_join_handles_mixed_int_and_long_keys(spark, as_on_a_cluster):
    skewed_df = spark.range(100).withColumn("key", lit(7).cast("long"))
    assert (
        lookup_join(
            skewed_df, spark.createDataFrame([(7,)], "key int"), ["key"], ["id"]
        ).count()
        == 100
    )


def test_hot_key_is_split_into_small_salt_buckets(as_on_a_cluster, skewed):
    bucket_counts_df = (
        HotKeys.measure(skewed, ["key"])
        .scatter(skewed, ["key"], ["id"])
        .groupBy("key", SALT)
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 20


def test_hot_keys_are_split_to_configured_size_regardless_of_total_row_count(spark):
    # One key with 400 rows and 50 keys with 20 rows each, among about two million single-row keys.
    key = (
        when(col("id") < 400, -1)
        .when(col("id") < 1_400, -2 - col("id") % 50)
        .otherwise(col("id"))
    )
    df = spark.range(2_000_000).withColumn("key", key)
    with settings(spark, {ROWS_PER_SPLIT_SETTING: "5"}):
        hot_keys = HotKeys.measure(df, ["key"])
    assert sorted(hot_keys.splits.values()) == [4] * 50 + [80]
    bucket_counts_df = (
        hot_keys.scatter(df.where("key < 0"), ["key"], ["id"])
        .groupBy("key", SALT)
        .count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 15
    assert (
        lookup_join(
            df.where("id < 2000"),
            spark.range(-51, 0).toDF("key"),
            ["key"],
            ["id"],
            hot=hot_keys,
        ).count()
        == 1_400
    )


def test_subsecond_event_burst_is_split_into_time_buckets(spark, as_on_a_cluster):
    times = [datetime(2025, 1, 1) + timedelta(microseconds=i) for i in range(400)]
    events_df = spark.createDataFrame(
        [("hot", time) for time in times], "key string, time timestamp_ntz"
    )
    bucketed_df = Timeline(
        "key", "time", HotKeys.measure(events_df, ["key"])
    ).with_next_time(events_df, "until")
    assert bucketed_df.groupBy(TIME_BUCKET).count().agg(F.max("count")).first()[0] < 150
    assert [row.until for row in bucketed_df.orderBy("time").collect()] == [
        *times[1:],
        None,
    ]


def test_quantiles_and_gini_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "same": [3] * 9,
        None: [rng.randrange(1, 20) for _ in range(202)],
    }
    df = spark.createDataFrame(
        [(key, n) for key, values in groups.items() for n in [*values, None]],
        "key string, v int",
    )
    result_df = (
        histogram(df, ["key"], "v")
        .groupBy("key")
        .agg(quantile("v", 0.1), quantile("v", 0.5), gini("v"))
    )
    expected = [
        (
            key,
            *map(float, np.quantile(v, [0.1, 0.5])),
            sum(abs(a - b) for a in v for b in v) / (2 * len(v) * sum(v)),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, as_on_a_cluster):
    numbered_df = add_global_row_number(
        spark.range(500).repartition(3), [desc("id")], "place"
    )
    assert_same_rows(
        numbered_df.collect(),
        [(500 - row_number, row_number) for row_number in range(1, 501)],
    )


def test_bucketed_timeline_matches_unbucketed_window(spark, as_on_a_cluster):
    rng = random.Random(3)
    times = [None] + [
        datetime(1969, 12, 31, 20) + timedelta(minutes=m)
        for m in rng.sample(range(900), 80)
    ]
    events = [
        (key, ts, rng.choice([None, 1, 2]))
        for key, key_times in (("hot", times), ("cold", times[:4]))
        for ts in key_times
    ]
    events = spark.createDataFrame(events, "key string, time timestamp_ntz, value int")

    def collect_window_results(timeline):
        lag_lead_df = timeline.with_next_time(
            timeline.with_previous(events, "value", "before"), "until"
        )
        running_count_df = timeline.with_running_count(
            lag_lead_df, col("value") == 1, "ones"
        )
        return running_count_df.select(
            *events.columns, "before", "until", "ones"
        ).collect()

    hot_keys = HotKeys.measure(events, ["key"])
    assert hot_keys
    assert_same_rows(
        collect_window_results(Timeline("key", "time", hot_keys)),
        collect_window_results(Timeline("key", "time", HotKeys())),
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_matches_every_query_within_edit_distance_one(spark, as_on_a_cluster):
    rng = random.Random(4)
    references, queries = (
        {"".join(rng.choices("ab😀", k=rng.randrange(10))) for _ in range(n)}
        for n in (160, 400)
    )
    result_df = nearest_within_one_edit(
        spark.createDataFrame([(text,) for text in queries], "text string"),
        spark.createDataFrame(
            [(text, text[::-1]) for text in references], "text string, label string"
        ),
    )
    matches = {
        text: [ref[::-1] for ref in references if edit_distance(text, ref) <= 1]
        for text in queries
    }
    assert_same_rows(
        result_df.collect(),
        [(text, min(labels)) for text, labels in matches.items() if labels],
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_set_overlaps_are_exact_with_high_frequency_members(
    spark, as_on_a_cluster, min_shared
):
    rng = random.Random(5)
    sets = defaultdict(set)
    for set_id in range(300):
        sets[set_id] |= set(rng.sample(range(60), rng.randrange(4)))
        sets[set_id] |= {-hot_member for hot_member in (1, 2, 3) if rng.random() < 0.9}
    memberships_df = spark.createDataFrame(
        [(set_id, member) for set_id, members in sets.items() for member in members],
        "set int, member int",
    )
    overlap_counts = Counter(
        {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)}
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), n)
        for (a, b), n in overlap_counts.items()
        if n >= min_shared
    ]
    assert_same_rows(
        find_overlapping_sets(memberships_df, min_shared).collect(), expected
    )
