"""Identity resolution and collaboration graph analysis.

Employees who share a name or a project are never joined pairwise. Each is linked to one representative of the
group instead, which yields the same connected components with a linear number of edges.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    split,
    sqrt,
    struct,
    trim,
    when,
)

from plantilla.operators.clean import distinct_rows
from plantilla.operators.graphs import (
    cluster_by_affinity,
    connected_components,
    pagerank,
)
from plantilla.operators.joins import union_all
from plantilla.operators.skew import HotKeys, lookup_join
from plantilla.plans.cleansed import project_bookings
from plantilla.plans.projects import hours_by_person_and_project
from plantilla.schemas import KEY, LOAD_ORDER
from plantilla.sources.tables import Tables
from plantilla.workspace import Scratch, materialize

# Edge weights are stored as integer thousandths so that their sums do not depend on the order of addition.
_EDGE_WEIGHT_SCALE = 1_000


def cluster_identities(employees: DataFrame) -> DataFrame:
    """Cluster rows that are transitively linked by the same email, or by the same name within a department.

    Emails and names are trimmed and compared case-insensitively. The cluster ID is the cluster's minimum load order.
    """
    email, name = (lower(trim(column)) for column in (KEY, "nombre"))
    has_name_key = (name != "") & col("departamento").isNotNull()
    keyed = employees.select(
        LOAD_ORDER,
        when(email.contains("@"), email).alias("address"),
        when(has_name_key, struct(name.alias("name"), "departamento")).alias("person"),
    )
    lookups = {
        key: keyed.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(LOAD_ORDER).alias(f"first_by_{key}"))
        for key in ("address", "person")
    }
    linked = keyed
    for key, lookup in lookups.items():
        linked = lookup_join(
            linked,
            lookup,
            [key],
            [LOAD_ORDER],
            "left",
            hot=HotKeys.measure(keyed, [key]),
        ).drop(key)
    node = coalesce("first_by_address", "first_by_person", LOAD_ORDER)
    with Scratch(employees.sparkSession, "identities") as scratch:
        linked = scratch.keep(
            linked.select(LOAD_ORDER, node.alias("node"), "first_by_person")
        )
        components = connected_components(
            linked.select("node", "first_by_person").toDF("src", "dst"), scratch
        )
        members = _join_node_groups(linked, "node", components, LOAD_ORDER).select(
            LOAD_ORDER, "component"
        )
        members = materialize(members, "members")
    clusters = members.groupBy("component").agg(
        F.min(LOAD_ORDER).alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"], [LOAD_ORDER]).drop("component")


def find_connected_employees(bookings_df: DataFrame) -> DataFrame:
    """Return each employee's component in the shared-project graph: its minimum email, headcount and project count."""
    memberships = materialize(
        distinct_rows(bookings_df, [KEY, "proyecto"]), "memberships"
    )
    # Employees only connect their projects to each other, so the graph needs no employee nodes.
    anchors = memberships.groupBy(KEY).agg(F.min("proyecto").alias("anchor"))
    edges = lookup_join(memberships, anchors, [KEY], ["proyecto"])
    groups = connected_components(
        edges.select(col("anchor").alias("src"), col("proyecto").alias("dst"))
    )
    groups = groups.withColumnRenamed("component", "group")

    members = materialize(
        _join_node_groups(anchors, "anchor", groups, KEY).select(KEY, "group"),
        "members",
    )
    projects = _join_node_groups(
        memberships.select("proyecto").distinct(),
        "proyecto",
        groups,
        "proyecto",
        HotKeys(),
    )
    group_stats = (
        union_all([members, projects])
        .groupBy("group")
        .agg(
            F.min(KEY).alias("component"),
            count(KEY).alias("n_people"),
            count("proyecto").alias("n_proyectos"),
        )
    )
    return lookup_join(members, group_stats, ["group"], [KEY]).drop("group")


def compute_pagerank(
    bookings_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every employee and project, with edges weighted by booked hours."""

    def build_node_id(node_type: str, column: str) -> Column:
        return concat(lit(f"{node_type}:"), column)

    edges = hours_by_person_and_project(
        bookings_df.where("horas_trabajadas > 0")
    ).select(
        build_node_id("person", KEY).alias("src"),
        build_node_id("project", "proyecto").alias("dst"),
        col("horas").alias("weight"),
    )
    parts = split("node", ":", 2)
    return pagerank(edges, iterations, damping).select(
        parts[0].alias("node_type"), parts[1].alias("node"), "score"
    )


def find_teams(bookings_df: DataFrame, min_share: float = 0.06) -> DataFrame:
    """Return each employee's team, its size, and the share of the employee's hours booked on the team's projects.

    Hours are down-weighted when a project has many members, when those members have many different main projects,
    and when the employee has many projects. This stops company-wide projects and shared accounts from merging
    everyone into one team. Projects are clustered by shared members, each employee is assigned to the community
    where their total weight is highest, and each team is identified by its minimum email.
    """
    with Scratch(bookings_df.sparkSession, "teams") as scratch:
        members = materialize(_assign_teams(bookings_df, min_share, scratch), "members")
    teams = members.groupBy("community").agg(
        F.min(KEY).alias("team"), count("*").alias("team_size")
    )
    return lookup_join(members, teams, ["community"], [KEY]).select(
        KEY, "team", "team_size", "share_in_team"
    )


def _assign_teams(
    bookings_df: DataFrame, min_share: float, scratch: Scratch
) -> DataFrame:
    hours = scratch.keep(
        hours_by_person_and_project(bookings_df.where("horas_trabajadas > 0")).drop(
            "n_bookings"
        )
    )
    hot_employees = HotKeys.measure(hours, [KEY])
    hot_projects = HotKeys.measure(hours, ["proyecto"])
    project_sizes = hours.groupBy("proyecto").agg(count("*").alias("n_people"))
    weighted = lookup_join(hours, project_sizes, ["proyecto"], [KEY], hot=hot_projects)
    weighted = scratch.keep(
        weighted.withColumn("pull", col("horas") / sqrt("n_people")).drop("n_people")
    )
    main_projects = weighted.groupBy(KEY).agg(
        F.max(struct("pull", "proyecto"))["proyecto"].alias("home"),
        count("*").alias("n_projects"),
    )
    weight = ceil(col("pull") / sqrt("n_projects") * _EDGE_WEIGHT_SCALE)
    raw_edges = lookup_join(
        weighted, main_projects, [KEY], ["proyecto"], hot=hot_employees
    ).groupBy("home", "proyecto")
    raw_edges = scratch.keep(raw_edges.agg(F.sum(weight).alias("weight")))
    concentration = raw_edges.groupBy("proyecto").agg(
        (F.max("weight") / F.sum("weight")).alias("focus")
    )
    edges = lookup_join(
        raw_edges, concentration, ["proyecto"], ["home"], hot=hot_projects
    ).select(
        col("home").alias("src"),
        col("proyecto").alias("dst"),
        ceil(expr("weight * focus")).alias("weight"),
    )
    labeled = _join_node_groups(
        weighted,
        "proyecto",
        cluster_by_affinity(edges, min_share, scratch),
        KEY,
        hot_projects,
    )

    community_totals = labeled.groupBy(KEY, "community").agg(
        F.sum(ceil(col("pull") * _EDGE_WEIGHT_SCALE)).alias("pull"),
        F.sum("horas").alias("horas"),
    )
    top_community = F.max(struct("pull", "community", "horas"))
    return community_totals.groupBy(KEY).agg(
        top_community["community"].alias("community"),
        (top_community["horas"] / F.sum("horas")).alias("share_in_team"),
    )


def _join_node_groups(
    df: DataFrame,
    node_col: str,
    groups: DataFrame,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join the group label of the node in ``node_col``. Nodes missing from ``groups`` use their own ID."""
    (label_col,) = groups.drop("node").columns
    joined = lookup_join(
        df,
        groups.withColumnRenamed("node", node_col),
        [node_col],
        [spread_by],
        "left",
        hot=hot,
    )
    return joined.withColumn(label_col, coalesce(label_col, node_col))


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the employee records that belong to the same person."""
    return cluster_identities(Tables(spark, data_dir).employees)


def staffing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of employees linked by shared projects, to identify isolated teams."""
    return find_connected_employees(
        project_bookings(Tables(spark, data_dir).assignments)
    )


def staffing_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the centrality of each employee and project in the graph of booked hours."""
    return compute_pagerank(project_bookings(Tables(spark, data_dir).assignments))


def team_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees into teams by running community detection on project bookings."""
    return find_teams(project_bookings(Tables(spark, data_dir).assignments))
