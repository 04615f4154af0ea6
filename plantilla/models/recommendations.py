"""Project recommendations based on co-occurrence in employee bookings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    get,
    getbit,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from plantilla.operators.joins import union_all
from plantilla.operators.ranking import (
    add_global_row_number,
    add_group_row_number,
    top_per_group,
)
from plantilla.operators.skew import HotKeys, lookup_join
from plantilla.plans.cleansed import project_bookings
from plantilla.schemas import KEY, LOAD_ORDER
from plantilla.sources.tables import Tables
from plantilla.workspace import Scratch, materialize

# A project's hubs are its few highest-degree members whose project count exceeds this threshold, e.g. pool accounts.
_HUB_PROJECTS = 64
_HUBS_PER_PROJECT = 3

# Votes and scores use fixed-point scaling so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000

_CANDIDATES_PER_TASK = 500_000


def hold_out_latest_project(bookings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return distinct (email, project) pairs, flagging the latest as ``held_out`` for employees with several."""
    pairs = scratch.keep(
        bookings.groupBy(KEY, "proyecto").agg(F.min(LOAD_ORDER).alias("since"))
    )
    latest = pairs.groupBy(KEY).agg(
        when(count("*") > 1, F.max("since")).alias("newest")
    )
    joined = lookup_join(pairs, latest, [KEY], ["proyecto"])
    return joined.select(
        KEY, "proyecto", col("since").eqNullSafe(col("newest")).alias("held_out")
    )


def recommend(pairs: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` unseen projects for each email in the distinct ``pairs``, or all if there are fewer.

    A project is scored by the strongest association rule leading to it from one of the employee's own projects.
    Popularity breaks ties and fills any remaining slots. Weak rules are not pruned, and employees are never
    cross joined with projects.
    """
    with Scratch(pairs.sparkSession, "recommendations") as scratch:
        pairs = scratch.keep(pairs.select(KEY, "proyecto"))
        project_sizes = pairs.groupBy("proyecto").agg(count("*").alias("size"))
        projects = add_global_row_number(
            project_sizes, [desc("size"), "proyecto"], "project"
        )
        recommendations = materialize(
            _top_projects(pairs, projects, n, scratch), "choices"
        )
    return lookup_join(recommendations, projects, ["project"], [KEY]).select(
        KEY, "choice_no", "proyecto"
    )


def _top_projects(
    pairs: DataFrame, projects: DataFrame, n: int, scratch: Scratch
) -> DataFrame:
    project_counts = pairs.groupBy(KEY).agg(count("*").alias("n_own"))
    memberships = lookup_join(pairs, project_counts, [KEY], ["proyecto"])
    memberships = lookup_join(
        memberships,
        projects,
        ["proyecto"],
        [KEY],
        hot=HotKeys.measure(pairs, ["proyecto"]),
    )
    memberships = scratch.keep(memberships.select(KEY, "project", "size", "n_own"))

    voters = memberships.where("n_own > 1").withColumn(
        "vote", floor(_FIXED_POINT_SCALE / (col("n_own") - 1))
    )
    high_degree = voters.where(col("n_own") > _HUB_PROJECTS)
    hubs = scratch.keep(
        top_per_group(
            high_degree, ["project"], [desc("n_own"), KEY], _HUBS_PER_PROJECT, "place"
        )
    )
    rules = scratch.keep(_mine_association_rules(voters, hubs, scratch))
    candidates = union_all(
        [
            _join_top_candidates(
                memberships, rules, "project", [desc("score"), "also"], n, scratch
            ),
            *(
                []
                if hubs.isEmpty()
                else [_generate_hub_candidates(memberships, hubs, n, scratch)]
            ),
            _generate_popularity_candidates(memberships, n, projects.count()),
            memberships.select(KEY, "project", lit(True).alias("is_own")),
        ]
    )
    return top_per_group(
        _score_unseen_projects(candidates),
        [KEY],
        [desc_nulls_last("score"), "project"],
        n,
        "choice_no",
    )


def _score_unseen_projects(candidates: DataFrame) -> DataFrame:
    """Return the maximum ``score`` per employee and candidate ``project``, excluding their own projects.

    A small employee table fans out into many candidates with few duplicates. Partial aggregation would concentrate
    them in a few tasks, so they are counted first and repartitioned to match their volume.
    """
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, candidates.count() // _CANDIDATES_PER_TASK + 1)
    grouped = candidates.repartition(n_partitions, KEY, "project").groupBy(
        KEY, "project"
    )
    return grouped.agg(
        F.max("score").alias("score"), count("is_own").alias("is_own")
    ).where("is_own = 0")


def _mine_association_rules(
    voters: DataFrame, hubs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Mine ``project`` -> ``also`` rules supported by at least one non-hub member, scored by confidence.

    Each employee's vote is split across their other projects, which downweights pool accounts. A hub's projects are
    never self-joined: its votes are added to the rules generated by the other members.
    """
    memberships = voters.selectExpr(KEY, "project AS also")
    columns = ["project", "size", "also", "vote"]
    pairs = lookup_join(
        memberships, voters.join(hubs, [KEY, "project"], "left_anti"), [KEY], ["also"]
    )
    rules = scratch.keep(
        pairs.where("project <> also")
        .groupBy(*columns[:-1])
        .agg(F.sum("vote").alias("vote"))
    )
    hub_votes = lookup_join(
        rules.drop("vote"), hubs.select("project", KEY, "vote"), ["project"], ["also"]
    )
    votes = rules.union(
        hub_votes.join(memberships, [KEY, "also"], "left_semi").select(*columns)
    )
    return votes.groupBy("project", "also").agg(
        (F.sum("vote") / F.max("size")).alias("score")
    )


def _generate_hub_candidates(
    memberships: DataFrame, hubs: DataFrame, n: int, scratch: Scratch
) -> DataFrame:
    """Generate candidates from rules supported only by hubs, without enumerating those rules.

    A ``circle`` is a subset of a project's hubs. It assigns the same score to every project its hubs have in common,
    so each employee needs only their maximum score per subset and that subset's most popular projects.
    """
    accounts = sort_array(collect_list(struct("n_own", KEY, "vote"))).alias("accounts")
    bitmasks = explode(
        sequence(lit(1), expr("shiftleft(1, size(accounts)) - 1"))
    ).alias("subset")
    subsets = hubs.groupBy("project", "size").agg(accounts).select("*", bitmasks)
    members = F.filter("accounts", lambda _, i: getbit("subset", i) == 1)
    votes = aggregate(
        members["vote"], lit(0).cast("long"), lambda acc, vote: acc + vote
    )
    score = (votes / col("size")).alias("score")
    subsets = scratch.keep(
        subsets.select("project", members[KEY].alias("circle"), score)
    )

    def with_hub_key(df: DataFrame, i: int) -> DataFrame:
        return df.withColumn(KEY, coalesce(get("circle", i), get("circle", 0)))

    hub_projects = memberships.where(col("n_own") > _HUB_PROJECTS).selectExpr(
        KEY, "project AS also"
    )
    shared_projects = lookup_join(
        hub_projects,
        with_hub_key(subsets.select("circle").distinct(), 0),
        [KEY],
        ["also"],
    )
    for i in range(1, _HUBS_PER_PROJECT):
        shared_projects = with_hub_key(shared_projects, i).join(
            hub_projects, [KEY, "also"], "left_semi"
        )
    subset_scores = lookup_join(memberships, subsets, ["project"], [KEY]).where(
        ~array_contains("circle", col(KEY))
    )
    subset_scores = scratch.keep(
        subset_scores.groupBy(KEY, "n_own", "circle").agg(F.max("score").alias("score"))
    )
    return _join_top_candidates(
        subset_scores,
        scratch.keep(shared_projects.drop(KEY)),
        "circle",
        ["also"],
        n,
        scratch,
    )


def _join_top_candidates(
    employees: DataFrame,
    candidates: DataFrame,
    key: str,
    order_by: list[Column | str],
    n: int,
    scratch: Scratch,
) -> DataFrame:
    """Join employees to the top-ranked candidates for each ``key``, returning their ``project`` and ``score``.

    An employee on ``k`` projects needs only the top ``n + k`` candidates, since at most ``k`` are their own.
    Candidates are joined in pages of doubling size, so no employee receives more than twice that number per key.
    """
    paged = add_group_row_number(
        candidates, [key], order_by, "place", scratch
    ).withColumn("page", length(F.bin("place")))
    pages = explode(sequence(lit(1), length(F.bin(col("n_own") + n)))).alias("page")
    joined = lookup_join(employees.select("*", pages), paged, [key, "page"], [KEY])
    return joined.selectExpr(KEY, "also AS project", "score")


def _generate_popularity_candidates(
    memberships: DataFrame, n: int, n_projects: int
) -> DataFrame:
    """Generate candidates that include each employee's ``n`` most popular unseen projects.

    Project IDs are popularity ranks. Each of an employee's first ``n`` unseen ranks is either in the top
    ``n`` or at most ``n`` after the rank of one of their own projects.
    """
    own_top_ranks = memberships.where(col("project") < col("n_own") + n).select(
        KEY, "project"
    )
    starts = union_all(
        [
            memberships.select(KEY).distinct().withColumn("project", lit(0)),
            own_top_ranks,
        ]
    )
    candidates = starts.select(
        KEY, explode(sequence(col("project") + 1, col("project") + n)).alias("project")
    )
    return candidates.where(col("project") <= n_projects)


def project_recommendations(
    spark: SparkSession, data_dir: str, n: int = 5, hold_out: bool = True
) -> DataFrame:
    """Recommend new projects to each employee. With ``hold_out``, withhold their latest to measure the hit rate."""
    with Scratch(spark, "memberships") as scratch:
        pairs = hold_out_latest_project(
            project_bookings(Tables(spark, data_dir).assignments), scratch
        )
        return recommend(pairs.where("NOT held_out") if hold_out else pairs, n)
