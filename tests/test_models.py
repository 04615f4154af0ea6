"""Test the models against simple baselines on holdout data, and on degenerate inputs."""

import random
from collections import Counter, defaultdict
from itertools import islice, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, spark_partition_id, when

from plantilla.models.attrition import attrition_risk
from plantilla.models.ratings import rating_from_feedback, suggest_ratings
from plantilla.models.recommendations import project_recommendations, recommend
from plantilla.models.segments import segment_people, workforce_segments
from plantilla.models.topics import discover_topics, feedback_topics
from plantilla.operators.ranking import top_per_group
from plantilla.schemas import RATINGS
from plantilla.sources.tables import Tables
from plantilla.specifications import expand_sql
from plantilla.workspace import Scratch
from tests.datasets import assignment, employee, people, review, write_tables
from tests.helpers import get_physical_plan, query, collect_sorted


def area_under_curve(scores: np.ndarray, is_positive: np.ndarray) -> float:
    score_diffs = scores[is_positive, None] - scores[~is_positive]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_rating_model_beats_first_word_baseline(spark, medium_dir):
    sql = "SELECT seq, rendimiento, split_part(coalesce(feedback_ultimo_mes, ''), ' ', 1) FROM evaluaciones"
    rows = query(medium_dir, sql)[1]
    rating_counts = defaultdict(Counter)
    for seq, rating, word in rows:
        if rating in RATINGS and seq % 5:
            rating_counts[word][rating] += 1
    holdout = [row for row in rows if row[1] in RATINGS and row[0] % 5 == 0]
    baseline = np.mean(
        [
            max(RATINGS, key=rating_counts[word].__getitem__) == rating
            for _, rating, word in holdout
        ]
    )

    result = rating_from_feedback(spark, medium_dir).collect()
    assert {row.seq for row in result} == {
        seq for seq, rating, _ in rows if rating not in RATINGS or seq % 5 == 0
    }
    assert (
        np.mean([row.predicted == row.rendimiento for row in result if row.held_out])
        > baseline
    )


def test_rating_model_learns_rare_first_words_despite_noise(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = make_synthetic_words(22_400)
    reviews = []
    for seq in range(6_000):
        first_word_idx = rng.randrange(400)
        text = " ".join(
            [vocabulary[22_000 + first_word_idx], *rng.sample(vocabulary[:22_000], 150)]
        )
        reviews.append(
            review(
                seq, rendimiento=RATINGS[first_word_idx % 4], feedback_ultimo_mes=text
            )
        )
    result = rating_from_feedback(
        spark, write_tables(tmp_path, evaluaciones=reviews)
    ).collect()
    assert len(result) == 1_200 and all(
        row.predicted == row.rendimiento for row in result
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, awkward_dir
):
    reviews_df = Tables(spark, awkward_dir).reviews
    altered_df = reviews_df.withColumn(
        "rendimiento", when(col("seq") % 5 == 0, "Bajo").otherwise(col("rendimiento"))
    )
    expected, actual = (
        collect_sorted(suggest_ratings(df).select("seq", "predicted"))
        for df in (reviews_df, altered_df.repartition(5))
    )
    assert expected == actual and {predicted for _, predicted in expected} <= set(
        RATINGS
    )


@pytest.mark.parametrize("trained_on", [[], ["Bajo"], ["Bajo", "Muy Alto"]])
def test_predicts_rating_with_little_or_no_training_data(spark, tmp_path, trained_on):
    rows = [review(seq, rendimiento=rating) for seq, rating in enumerate(trained_on, 1)]
    data_dir = write_tables(
        tmp_path,
        evaluaciones=[*rows, review(9, rendimiento=None, feedback_ultimo_mes=None)],
    )
    (result,) = rating_from_feedback(spark, data_dir).collect()
    assert result.predicted in (trained_on or RATINGS) and not result.held_out


def test_attrition_model_beats_tenure_baseline_and_is_calibrated(spark, large_dir):
    sql = """-- uses: employee_mart, staff
        SELECT email, email IN (SELECT email FROM empleados_cambios WHERE operacion = 'baja' AND email IS NOT NULL),
               seq % 5 = 0, staff.antiguedad FROM employee_mart JOIN staff USING (email)"""
    tenure = {row[:3]: row[3] for row in query(large_dir, expand_sql(sql))[1]}
    result = attrition_risk(spark, large_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(tenure)
    holdout = [row for row in result if row.held_out]
    labels = np.array([row.has_left for row in holdout])
    risk = np.array([row.risk for row in holdout])
    assert (
        area_under_curve(risk, labels)
        > area_under_curve(-np.array([tenure[row[:3]] for row in holdout]), labels)
        + 0.05
    )
    assert (
        abs(risk.mean() - np.mean([row.has_left for row in result if not row.held_out]))
        < 0.02
    )


def test_attrition_risk_is_valid_probability_with_edge_cases_or_no_exits(
    spark, as_on_a_cluster, awkward_dir, tmp_path
):
    assert all(0 < row.risk < 1 for row in attrition_risk(spark, awkward_dir).collect())
    no_attrition_dir = write_tables(tmp_path, **people(a="X", b="X"))
    assert collect_sorted(attrition_risk(spark, no_attrition_dir).select("risk")) == [
        (0.0,),
        (0.0,),
    ]


def assert_good_segments(rows):
    rows = sorted(rows, key=lambda row: (row.sueldo, row.email))
    points, segments = np.array([row[1:4] for row in rows], dtype=float), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )
    assert set(segments) == set(range(min(5, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in sorted(set(segments))]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    baseline_sse = sum(
        ((band - band.mean(axis=0)) ** 2).sum()
        for band in np.array_split(points, 5)
        if len(band)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= baseline_sse + 1e-9


def test_segments_are_compact_and_deterministic(spark, medium_dir, awkward_dir):
    result_df = workforce_segments(spark, medium_dir)
    assert_good_segments(result_df.collect())
    assert collect_sorted(
        segment_people(result_df.drop("segment").repartition(7))
    ) == collect_sorted(result_df)
    assert_good_segments(workforce_segments(spark, awkward_dir).collect())


@pytest.mark.parametrize(
    "points",
    [
        [(20_000, 1, 1)] * 3,
        [(20_000, 1, 1), (20_000, 2, 1), (20_000, 2, 1)],
        [(20_000, 1, 1)] * 50 + [(20_000, 1, hours) for hours in range(2, 6)],
        [(20_000 + 100 * step, 1, 1) for step in range(103)],
    ],
)
def test_segmentation_handles_degenerate_points(spark, points):
    rows = [(f"{i:03}", *point) for i, point in enumerate(points)]
    mart_df = spark.createDataFrame(
        rows, "email string, sueldo int, antiguedad int, horas_trabajadas int"
    )
    assert_good_segments(segment_people(mart_df).collect())


def validate_and_score_recommendations(spark, data_dir) -> tuple[int, int]:
    """Assert that each employee is recommended five new projects, or all eligible ones if there are fewer.

    Return the holdout hit counts of the model and the popularity baseline.
    """
    sql = """-- uses: bookings
        SELECT email, list(proyecto ORDER BY seq) FROM bookings WHERE FILLED(proyecto) GROUP BY email"""
    train = {
        email: list(dict.fromkeys(projects))
        for email, projects in query(data_dir, expand_sql(sql))[1]
    }
    holdout = {
        email: projects.pop() for email, projects in train.items() if len(projects) > 1
    }
    popularity = Counter(project for projects in train.values() for project in projects)
    ranked = sorted(popularity, key=lambda project: (-popularity[project], project))
    recs = defaultdict(dict)
    for email, rank, project in project_recommendations(spark, data_dir).collect():
        recs[email][rank] = project
    hits = baseline_hits = 0
    for email, projects in train.items():
        eligible = [project for project in ranked if project not in projects]
        recommended = set(recs[email].values())
        assert sorted(recs[email]) == list(range(1, min(5, len(eligible)) + 1))
        assert len(recommended) == len(recs[email]) and recommended <= set(eligible)
        hits = hits + (holdout.get(email) in recommended)
        baseline_hits = baseline_hits + (holdout.get(email) in eligible[:5])
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    hits, baseline_hits = validate_and_score_recommendations(spark, medium_dir)
    assert hits > 2 * baseline_hits


def test_recommendations_use_low_confidence_rules_and_all_project_pairs(spark):
    # Each association rule from "Grande" has 0.5% confidence.
    # "B" and "C" co-occur only for an employee whose smallest project is "A".
    pairs = [
        (f"g{i}", project)
        for i in range(200)
        for project in ("Grande", f"Chico {i:03}")
    ]
    pairs += [(f"p{i}", "Popular") for i in range(300)] + [("solo", "Grande")]
    pairs += [("trio", "A"), ("trio", "B"), ("trio", "C"), ("b", "B"), ("c", "C")]
    result_df = recommend(
        spark.createDataFrame(pairs, "email string, proyecto string"), n=2
    )
    assert collect_sorted(result_df.where("email IN ('solo', 'b')")) == [
        ("b", 1, "C"),
        ("b", 2, "A"),
        ("solo", 1, "Chico 000"),
        ("solo", 2, "Chico 001"),
    ]


@pytest.mark.parametrize("hub_projects", [64, 4])
def test_recommendations_match_brute_force_for_employees_with_many_projects(
    spark, monkeypatch, hub_projects
):
    monkeypatch.setattr("plantilla.models.recommendations._HUB_PROJECTS", hub_projects)
    rng = random.Random(3)
    sizes = [90, 40, 40, 40, 40, *(rng.randint(1, 5) for _ in range(80))]
    assigned = {
        f"p{i}": {f"P{n:03}" for n in rng.sample(range(120), size)}
        for i, size in enumerate(sizes)
    }
    popularity = Counter(
        project for projects in assigned.values() for project in projects
    )
    pair_weights = Counter()
    for projects in assigned.values():
        pair_weights.update(
            {
                pair: 1_000_000 // (len(projects) - 1)
                for pair in permutations(projects, 2)
            }
        )

    def sort_key(email: str, target: str) -> tuple:
        return (
            -max(
                pair_weights[src, target] / popularity[src] for src in assigned[email]
            ),
            -popularity[target],
            target,
        )

    expected = [
        (email, rank, key[-1])
        for email in assigned
        for rank, key in enumerate(
            sorted(
                sort_key(email, target)
                for target in popularity.keys() - assigned[email]
            )[:5],
            1,
        )
    ]
    pairs = [(email, project) for email in assigned for project in assigned[email]]
    result_df = recommend(spark.createDataFrame(pairs, "email string, proyecto string"))
    assert sorted(result_df.collect()) == sorted(expected)


def test_recommends_all_remaining_projects_when_few_are_eligible(
    spark, as_on_a_cluster, awkward_dir, tmp_path
):
    validate_and_score_recommendations(spark, awkward_dir)
    bookings = [("busy", i) for i in range(58)] + [(f"p{i}", i) for i in range(60)]
    rows = [
        assignment(seq, email, proyecto=f"P{project_id}")
        for seq, (email, project_id) in enumerate(bookings)
    ]
    validate_and_score_recommendations(
        spark, write_tables(tmp_path, proyectos_empleados=rows)
    )


def test_candidate_partition_size_is_bounded_without_changing_recommendations(
    spark, monkeypatch
):
    rng, partition_sizes = random.Random(5), Counter()
    pairs = [
        (f"p{i}", f"P{project_id}")
        for i in range(400)
        for project_id in rng.sample(range(100), 3)
    ]
    pairs = spark.createDataFrame(pairs, "email string, proyecto string")
    expected = collect_sorted(recommend(pairs))

    def spy_top_per_group(df, keys, *args):
        if keys == ["email"]:
            partition_sizes.update(
                row.task
                for row in df.withColumn("task", spark_partition_id()).collect()
            )
        return top_per_group(df, keys, *args)

    monkeypatch.setattr(
        "plantilla.models.recommendations.top_per_group", spy_top_per_group
    )
    monkeypatch.setattr(
        "plantilla.models.recommendations._CANDIDATES_PER_TASK", 1_000, raising=False
    )
    assert collect_sorted(recommend(pairs)) == expected
    assert partition_sizes.total() > 10_000 and max(partition_sizes.values()) <= 1_000


def get_topic_word_sets(reviews_df) -> list[set]:
    return [
        set(row[1])
        for row in discover_topics(reviews_df)
        .groupBy("topic")
        .agg(collect_set("word"))
        .collect()
    ]


def make_synthetic_words(n: int) -> list[str]:
    return [
        "zz" + "".join(letters)
        for letters in islice(product("bcdfghjklmnpqrstv", repeat=4), n)
    ]


@pytest.mark.parametrize("sentences", [1, 2])
def test_discovers_all_60_topics_in_720_word_vocabulary(spark, tmp_path, sentences):
    rng = random.Random(9)
    vocabulary = make_synthetic_words(720)
    expected_topics = [vocabulary[start : start + 12] for start in range(0, 720, 12)]
    reviews = []
    for seq in range(6_000):
        text = ". ".join(
            " ".join(rng.sample(expected_topics[seq % 60], 3)) for _ in range(sentences)
        )
        reviews.append(
            review(
                seq, f"{seq}@test.example", feedback_ultimo_mes=f"Excelente. {text}."
            )
        )
    actual_topics = get_topic_word_sets(
        Tables(spark, write_tables(tmp_path, evaluaciones=reviews)).reviews
    )
    assert sorted(map(sorted, actual_topics)) == sorted(map(sorted, expected_topics))


def test_detects_word_cooccurrence_across_long_sentences(spark, tmp_path):
    # Synthetic feedback: a topic's two words start and end the sentence, with 14 random words between them.
    rng = random.Random(10)
    vocabulary = ["qa", "ux", *make_synthetic_words(58)]
    expected_topics = [vocabulary[start : start + 2] for start in range(0, 20, 2)]
    reviews = []
    for seq in range(1_500):
        first_word, last_word = expected_topics[seq % 10]
        text = " ".join([first_word, *rng.sample(vocabulary[20:], 14), last_word])
        reviews.append(
            review(
                seq, f"{seq}@test.example", feedback_ultimo_mes=f"Excelente. {text}."
            )
        )
    actual_topics = get_topic_word_sets(
        Tables(spark, write_tables(tmp_path, evaluaciones=reviews)).reviews
    )
    assert sorted(map(sorted, actual_topics)) == expected_topics


def test_long_review_does_not_produce_more_rows_than_words(
    spark, tmp_path, monkeypatch
):
    vocabulary = make_synthetic_words(3_000)
    original_keep = Scratch.keep
    row_counts = []
    expected_topics = [vocabulary[start : start + 2] for start in range(0, 20, 2)]
    texts = [
        " ".join(vocabulary),
        *(" ".join(expected_topics[seq % 10]) for seq in range(200)),
    ]
    reviews = [
        review(seq, f"{seq}@test.example", feedback_ultimo_mes=text)
        for seq, text in enumerate(texts)
    ]

    def spy_keep(scratch, df):
        row_counts.append((materialized_df := original_keep(scratch, df)).count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    actual_topics = get_topic_word_sets(
        Tables(spark, write_tables(tmp_path, evaluaciones=reviews)).reviews
    )
    assert (
        sorted(map(sorted, actual_topics)) == expected_topics
        and max(row_counts) == 3_400
    )


def test_words_are_shuffled_once_on_bigint_review_key(spark, tmp_path, monkeypatch):
    # Synthetic feedback: a topic's first word is repeated in a later sentence.
    vocabulary = make_synthetic_words(20)
    original_keep = Scratch.keep
    plans = []
    key_types = set()
    expected_topics = [vocabulary[start : start + 2] for start in range(0, 20, 2)]
    texts = [
        "{0} {1}. {0} {0}.".format(*expected_topics[seq % 10]) for seq in range(200)
    ]
    reviews = [
        review(seq, f"{seq}@test.example", feedback_ultimo_mes=text)
        for seq, text in enumerate(texts)
    ]

    def spy_keep(scratch, df):
        plans.append(get_physical_plan(df))
        key_types.update(dtype for name, dtype in df.dtypes if name == "review")
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    actual_topics = get_topic_word_sets(
        Tables(spark, write_tables(tmp_path, evaluaciones=reviews)).reviews
    )
    assert sorted(map(sorted, actual_topics)) == expected_topics
    assert "".join(plans).count(
        "Exchange hashpartitioning(review#"
    ) == 1 and key_types == {"bigint"}


def test_recovers_synthetic_topics_and_department_weights(spark, tmp_path):
    # Synthetic feedback: each review covers one topic, its verb predicts the rating, and a fixed phrase adds noise.
    topics = [
        {"plazos", "agenda", "hitos"},
        {"gastos", "facturas", "presupuesto"},
        {"clientes", "quejas", "pedidos"},
    ]
    rng, employees, reviews = random.Random(8), [], []
    for seq in range(900):
        department, topic_idx = ("Ventas", 2) if seq % 3 == 2 else ("Oficina", seq % 3)
        rating, verb = rng.choice([("Bajo", "Descuida"), ("Muy Alto", "Domina")])
        sentences = [
            f"{verb} los {word}{rng.choice(['', ' cuando llueve fuerte'])}."
            for word in rng.sample(sorted(topics[topic_idx]), 2)
        ]
        employees.append(employee(seq, f"{seq}@test.example", departamento=department))
        reviews.append(
            review(
                seq,
                f"{seq}@test.example",
                rendimiento=rating,
                feedback_ultimo_mes="Excelente. " + " ".join(sentences),
            )
        )
    data_dir = write_tables(tmp_path, empleados=employees, evaluaciones=reviews)
    result = feedback_topics(spark, data_dir).collect()
    weights = {
        (row.departamento, frozenset(row.top_words.split(", "))): row.weight
        for row in result
    }
    topic_keys = list(map(frozenset, topics))
    assert weights == {
        ("Oficina", topic_keys[0]): 0.5,
        ("Oficina", topic_keys[1]): 0.5,
        ("Ventas", topic_keys[2]): 1.0,
    }


def test_sample_feedback_topics_group_words_by_subject(spark, medium_dir):
    topics = get_topic_word_sets(Tables(spark, medium_dir).reviews)
    for keywords in (
        {"plazos", "calendario", "hitos"},
        {"seguridad", "simulacros"},
        {"presupuesto", "facturas"},
    ):
        assert sum(keywords <= topic for topic in topics) == 1
    assert not any({"plazos", "seguridad"} <= topic for topic in topics)


def test_topic_weights_sum_to_one_on_edge_case_feedback(spark, awkward_dir):
    weights_df = (
        feedback_topics(spark, awkward_dir).groupBy("departamento").agg(F.sum("weight"))
    )
    assert all(total == pytest.approx(1) for _, total in weights_df.collect())
