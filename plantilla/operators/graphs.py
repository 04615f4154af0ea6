"""Graph algorithms on edge tables with the columns ``src`` and ``dst``, plus ``weight`` for weighted algorithms.

Every iteration is materialized, so a lost executor costs one iteration at most. High-degree nodes are salted.
Cluster assignments are materialized too, in ``scratch`` if one is given because they need not outlive it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from plantilla.operators.columns import no_rows
from plantilla.operators.skew import SALT, HotKeys, lookup_join, rows_per_split
from plantilla.workspace import Scratch, materialize

_ITERATIONS_PER_CHECKPOINT = 5
_POINTER_JUMPS = 2


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge to another. A component's ID is one of its nodes.

    As in Boruvka's algorithm, each iteration merges every node with its lowest-hash neighbour and rewrites the
    edges between the resulting groups. This contracts a star in one iteration and at least halves a chain.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        return _canonicalize_edges(df.where(col("src") != col("dst"))).distinct()

    def choose_min_hash_neighbours(df: DataFrame, iteration: int) -> DataFrame:
        neighbour = min_by("dst", xxhash64(lit(iteration), "dst"))
        return (
            _symmetrize_edges(df)
            .groupBy(col("src").alias("node"))
            .agg(neighbour.alias("parent"), _degree())
        )

    components = _contract_graph(
        edges.select("src", "dst"), normalize_edges, choose_min_hash_neighbours, scratch
    )
    return components.withColumnRenamed("parent", "component")


def cluster_by_affinity(
    edges: DataFrame, min_share: float, scratch: Scratch | None = None
) -> DataFrame:
    """Run affinity clustering and return ``node`` and ``community`` for the nodes in non-singleton clusters.

    Weights are integers, and a self-loop represents a node's internal weight. In each iteration, every cluster merges
    with its most strongly connected neighbour if that edge has at least ``min_share`` of its total weight.
    The criterion is local, so unlike modularity it does not merge ever larger clusters as the graph grows.
    """
    return _run_affinity_clustering(
        edges, col("tie.weight") >= col("volume") * min_share, scratch
    )


def cluster_by_external_weight(
    edges: DataFrame, max_external_share: float, scratch: Scratch | None = None
) -> DataFrame:
    """Like :func:`cluster_by_affinity`, but merge a cluster while over ``max_external_share`` of its weight is external.

    The criterion ignores how that weight is distributed across edges, so a clique of any size becomes one cluster.
    """
    return _run_affinity_clustering(
        edges, col("outside") > col("volume") * max_external_share, scratch
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of iterations on an undirected graph with positive weights.

    Nodes are mapped to numeric IDs, and the edges are partitioned and sorted once and then cached, so each
    iteration shuffles only scores.
    """
    spark = edges.sparkSession
    with Scratch(spark, "pagerank") as scratch:
        directed_edges = _symmetrize_edges(scratch.keep(edges))
        weighted_degrees = directed_edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
        nodes = scratch.keep(
            weighted_degrees.withColumn("id", monotonically_increasing_id())
        )
        n_nodes = max(nodes.count(), 1)

        hot_nodes = HotKeys.measure(directed_edges, ["src"])
        senders = nodes.select(
            col("node").alias("src"), col("id").alias("sender"), "strength"
        )
        receivers = nodes.select(col("node").alias("dst"), col("id").alias("receiver"))
        indexed_edges = lookup_join(
            directed_edges, senders, ["src"], ["dst"], hot=hot_nodes
        )
        indexed_edges = lookup_join(
            indexed_edges, receivers, ["dst"], ["src"], hot=hot_nodes
        )
        probability = (col("weight") / col("strength")).alias("share")
        transitions = scratch.keep(
            indexed_edges.select(col("sender").alias("id"), "receiver", probability)
        )

        hot_keys = HotKeys.measure(transitions, ["id"]) if hot_nodes else hot_nodes
        join_keys = ["id", SALT] if hot_keys else ["id"]
        transitions = (
            hot_keys.scatter(transitions, ["id"], ["receiver"])
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            scores = nodes.select("id", lit(1 / n_nodes).alias("score"))
            for iteration in range(1, iterations + 1):
                contributions = transitions.hint("merge").join(
                    hot_keys.replicate(scores, ["id"]), join_keys
                )
                score = (1 - damping) / n_nodes + damping * F.sum(
                    col("score") * col("share")
                )
                scores = contributions.groupBy(col("receiver").alias("id")).agg(
                    score.alias("score")
                )
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    and iteration < iterations
                ):
                    scores = scratch.keep(scores)
            return materialize(
                nodes.join(scores, "id").select("node", "score"), "scores"
            )
        finally:
            transitions.unpersist()


def _run_affinity_clustering(
    edges: DataFrame, merge_condition: Column, scratch: Scratch | None
) -> DataFrame:
    def normalize_edges(df: DataFrame) -> DataFrame:
        return (
            _canonicalize_edges(df)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )

    def choose_max_weight_neighbours(df: DataFrame, _: int) -> DataFrame:
        external_edge = when(col("src") != col("dst"), struct("weight", "dst"))
        weight_sums = F.sum("weight").alias("volume"), F.sum(
            external_edge["weight"]
        ).alias("outside")
        nodes = (
            _symmetrize_edges(df)
            .groupBy(col("src").alias("node"))
            .agg(F.max(external_edge).alias("tie"), *weight_sums, _degree())
        )
        return nodes.select(
            "node", when(merge_condition, col("tie.dst")).alias("parent"), "degree"
        )

    return _contract_graph(
        edges, normalize_edges, choose_max_weight_neighbours, scratch
    ).withColumnRenamed("parent", "community")


def _contract_graph(
    edges: DataFrame,
    normalize_edges: Callable[[DataFrame], DataFrame],
    choose_parents: Callable[[DataFrame, int], DataFrame],
    output_scratch: Scratch | None,
) -> DataFrame:
    """Merge nodes into their chosen parents until none has one, and return each ``node`` with its root ``parent``.

    ``choose_parents`` also returns each node's ``degree``. The maximum is collected during the write, so only
    iterations with a high-degree node run extra jobs to detect hot keys.
    """
    spark = edges.sparkSession
    with Scratch(spark, "graph") as scratch:
        current_edges, levels = scratch.keep(normalize_edges(edges)), []
        while True:
            choices = choose_parents(current_edges, len(levels))
            choices, (n_merging, max_degree) = scratch.keep_and_measure(
                choices, count("parent"), F.max("degree")
            )
            if not n_merging:
                break
            is_skewed = max_degree > rows_per_split(spark)
            parents = scratch.keep(
                _compress_paths(choices.select("node", "parent").dropna(), is_skewed)
            )
            levels.append((parents, is_skewed))
            hot_keys = (
                HotKeys.measure(_symmetrize_edges(current_edges), ["src"])
                if is_skewed
                else HotKeys()
            )
            current_edges = scratch.keep(
                normalize_edges(
                    _replace_with_parents(
                        _replace_with_parents(
                            current_edges, "src", "dst", parents, hot_keys
                        ),
                        "dst",
                        "src",
                        parents,
                        hot_keys,
                    )
                )
            )

        if not levels:
            return no_rows(
                spark, current_edges.select("src", "dst").toDF("node", "parent").schema
            )
        roots, _ = levels.pop()
        for parents, is_skewed in reversed(levels):
            resolved = _replace_with_parents(
                parents, "parent", "node", roots, _find_hot_parents(parents, is_skewed)
            )
            roots = scratch.keep(
                resolved.unionByName(roots.join(parents, "node", "left_anti"))
            )
        return (
            output_scratch.keep(roots)
            if output_scratch
            else materialize(roots, "groups")
        )


def _compress_paths(pointers: DataFrame, is_skewed: bool) -> DataFrame:
    """Shorten ``node -> parent`` paths with a few pointer jumps. In a two-node cycle, the lower becomes the root."""
    hot_keys = _find_hot_parents(pointers, is_skewed)
    grandparents = _replace_with_parents(
        pointers.withColumn("next", col("parent")), "next", "node", pointers, hot_keys
    )
    cycle_root = when(col("next") == col("node"), least("node", "parent"))
    pointers = grandparents.select(
        "node", coalesce(cycle_root, "parent").alias("parent")
    )
    for _ in range(_POINTER_JUMPS):
        pointers = _replace_with_parents(
            pointers,
            "parent",
            "node",
            pointers,
            _find_hot_parents(pointers, bool(hot_keys)),
        )
    return pointers


def _replace_with_parents(
    df: DataFrame, column: str, spread_by: str, parents: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        col("node").alias(column), col("parent").alias("_renamed")
    )
    joined = lookup_join(df, parent_lookup, [column], [spread_by], "left", hot=hot_keys)
    return joined.withColumn(column, coalesce("_renamed", column)).select(*df.columns)


def _find_hot_parents(pointers: DataFrame, may_be_skewed: bool) -> HotKeys:
    return HotKeys.measure(pointers, ["parent"]) if may_be_skewed else HotKeys()


def _degree() -> Column:
    return count("*").alias("degree")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.withColumns({"src": col("dst"), "dst": col("src")}))
