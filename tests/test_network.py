"""Test the graph jobs against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from plantilla.operators.graphs import connected_components
from plantilla.plans import network
from plantilla.specifications import expand_sql
from tests.datasets import SKEWED_EMAIL, assignment, write_tables
from tests.helpers import assert_same_rows, query, collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, small_dir, awkward_dir) -> str:
    if request.param == "sample":
        return small_dir
    request.getfixturevalue("as_on_a_cluster")
    return awkward_dir


def find_connected_components(edges) -> list[set]:
    neighbours, components = defaultdict(set), []
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    while neighbours:
        component = set()
        frontier = [next(iter(neighbours))]
        while frontier:
            component.add(node := frontier.pop())
            frontier += neighbours.pop(node, ())
        components.append(component)
    return components


def hours(data_dir) -> list[tuple]:
    sql = """-- uses: bookings
        SELECT email, proyecto, sum(horas_trabajadas) FROM bookings WHERE FILLED(proyecto) GROUP BY ALL"""
    return query(data_dir, expand_sql(sql))[1]


def test_each_long_path_forms_one_component(spark):
    edges = [(n, n + 1) for n in range(3_000) if n != 2_000] + [(-1, -1), (5, 4)]
    components = defaultdict(set)
    for node, component_id in connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    ).collect():
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(2_001)),
        set(range(2_001, 3_001)),
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_identity_clusters(spark, data_dir):
    edges = []
    for seq, name, email, department in query(
        data_dir, "SELECT seq, nombre, email, departamento FROM empleados"
    )[1]:
        name, email = ((text or "").strip(" ").lower() for text in (name, email))
        edges += [(seq, seq)] + [(seq, email)] * ("@" in email)
        edges += [(seq, (name, department))] * (bool(name) and department is not None)
    clusters = [
        [node for node in component if isinstance(node, int)]
        for component in find_connected_components(edges)
    ]
    expected = [
        (seq, min(cluster), len(cluster)) for cluster in clusters for seq in cluster
    ]
    assert_same_rows(
        network.employee_identity_clusters(spark, data_dir).collect(), expected
    )


def test_staffing_components(spark, data_dir):
    expected = []
    for component in find_connected_components(
        (email, (project,)) for email, project, _ in hours(data_dir)
    ):
        emails = [node for node in component if isinstance(node, str)]
        expected += [
            (email, min(emails), len(emails), len(component) - len(emails))
            for email in emails
        ]
    assert_same_rows(network.staffing_components(spark, data_dir).collect(), expected)


def test_staffing_influence_matches_weighted_pagerank(spark, data_dir):
    weights = defaultdict(dict)
    for email, project, total_hours in hours(data_dir):
        if total_hours:
            weights["person", email]["project", project] = weights["project", project][
                "person", email
            ] = total_hours
    weighted_degree = {node: sum(edges.values()) for node, edges in weights.items()}
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(20):
        contributions = {
            node: sum(
                scores[neighbour] * weight / weighted_degree[neighbour]
                for neighbour, weight in edges.items()
            )
            for node, edges in weights.items()
        }
        scores = {
            node: 0.15 / len(weights) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    assert_same_rows(
        network.staffing_influence(spark, data_dir).collect(),
        [(*node, score) for node, score in scores.items()],
    )


def test_detects_teams_despite_shared_account_and_company_wide_project(
    spark, as_on_a_cluster, tmp_path
):
    rng, bookings = random.Random(6), []
    for team in range(8):
        projects = [f"P{team}-{i}" for i in range(1 + team % 4)]
        for person in range(20):
            email = f"{team}-{person}@test.example"
            bookings += [
                (email, project, 150)
                for project in rng.sample(projects, min(2, len(projects)))
            ]
            bookings += [(email, "General", 100)] * (person % 2) + [
                (email, f"P{(team + 1) % 8}-0", 40)
            ] * (person == 0)
        bookings += [(SKEWED_EMAIL, project, 200) for project in projects]
    rows = [
        assignment(seq, email, proyecto=project, horas_trabajadas=n)
        for seq, (email, project, n) in enumerate(bookings)
    ]
    result = network.team_communities(
        spark, write_tables(tmp_path, proyectos_empleados=rows)
    ).collect()

    assert len(result) == 161 and all(0 < row.share_in_team <= 1 for row in result)
    assert all(
        row.team == f"{row.email[0]}-0@test.example"
        for row in result
        if row.email != SKEWED_EMAIL
    )
    assert {row.team: row.team_size for row in result} == Counter(
        row.team for row in result
    )


def test_teams_are_small_cohesive_and_deterministic(spark, medium_dir):
    result = collect_sorted(network.team_communities(spark, medium_dir))
    assert max(size for _, _, size, _ in result) < len(result) / 10
    assert sum(share for *_, share in result) / len(result) > 0.8
    assert collect_sorted(network.team_communities(spark, medium_dir)) == result
