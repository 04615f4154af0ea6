"""Tests for workspace cleanup. Intermediate tables contain PII, so jobs keep only those their result reads."""

from pathlib import Path

import pytest

from plantilla.cli import find_jobs
from plantilla.workspace import get_shared_root

JOBS_WITH_INTERMEDIATES = [
    "employee_identity_clusters",
    "feedback_topics",
    "project_overlap",
    "project_recommendations",
    "team_communities",
]


@pytest.mark.parametrize("name", JOBS_WITH_INTERMEDIATES)
def test_keeps_only_intermediate_tables_read_by_result(spark, small_dir, name):
    shared_root = Path(get_shared_root(spark))
    folders_before = set(shared_root.glob("plantilla/*"))
    result = find_jobs()[name](spark, small_dir)
    input_files = result.inputFiles()
    new_folders = set(shared_root.glob("plantilla/*")) - folders_before
    assert new_folders and not [
        folder.name
        for folder in new_folders
        if not any(f"/{folder.name}/" in file for file in input_files)
    ]
    assert result.count() > 0


def test_model_fits_and_predicts_after_graph_job_in_same_session(spark, small_dir):
    jobs = find_jobs()
    jobs["staffing_components"](spark, small_dir)
    risks = {row.risk for row in jobs["attrition_risk"](spark, small_dir).collect()}
    assert len(risks) > 1 and all(0 < risk < 1 for risk in risks)
