"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re
from functools import partial

import pytest

from slotcast.plans import (
    chunks,
    evaluation,
    features,
    intake,
    profiling,
    reconciliation,
    regressors,
)
from slotcast.sources.files import Location
from slotcast.sources.matrices import read_matrices
from tests.support import get_sample_data_dir, values, write_extracts


@pytest.fixture
def plan_of(large_spark, capsys):
    def explain(job) -> str:
        result_df = job(large_spark, get_sample_data_dir("sf0.001"))
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "job",
    [
        chunks.number_chunks,
        features.code_categories_sorted,
        reconciliation.join_placements_full,
        evaluation.confusion_matrix,
    ],
)
def test_large_input_avoids_broadcasts_cartesian_products_and_python_udfs(plan_of, job):
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan_of(job))


@pytest.mark.parametrize(
    "job", [reconciliation.join_audit, profiling.approx_distinct_counts]
)
def test_reports_prune_metric_line_column(plan_of, job):
    assert "metric_line" not in plan_of(job)


@pytest.mark.parametrize(
    "job", [evaluation.confusion_matrix, evaluation.classification_report]
)
def test_prediction_log_is_scanned_once(plan_of, job):
    assert plan_of(job).count("FileScan") == 1


def test_rows_are_numbered_in_partitioned_windows(plan_of):
    (window_spec,) = re.findall(
        r"windowspecdefinition\(([^)]*metric_line[^)]*)", plan_of(chunks.number_chunks)
    )
    assert window_spec.startswith("_bucket0")


def collect_metric_scans(session, job, odd_data, base_dir) -> list[str]:
    """Run a job and return the plan description of every metrics table scan across its SQL executions."""
    data_dir = write_extracts(base_dir / "extracts", odd_data)
    status_store = session._jsparkSession.sharedState().statusStore()
    job(session, data_dir).collect()
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList().iterator()
    scans = []
    while executions.hasNext():
        plan_tree, _, details = (
            executions.next().physicalPlanDescription().partition("\n\n")
        )
        scan_ids = set(
            re.findall(
                r"Scan parquet +(\(\d+\))", plan_tree.partition("== Initial Plan ==")[0]
            )
        )
        nodes = (node.strip() for node in details.split("\n\n"))
        scans += [
            node
            for node in nodes
            if node.startswith(tuple(scan_ids))
            and re.search(f"{data_dir}/\\w+_metrics", node)
        ]
    return scans


@pytest.mark.parametrize(
    "job",
    [
        chunks.number_chunks,
        features.export_feature_matrices,
        partial(
            regressors.run_hourly_regressor, learning_rate=0.3, max_depth=1, trees=1
        ),
    ],
)
def test_numbered_metric_rows_are_joined_once(large_spark, odd_data, tmp_path, job):
    scans = collect_metric_scans(large_spark, job, odd_data, tmp_path)
    assert sum("_line#" in scan for scan in scans) == 1


def test_merging_four_extracts_scans_metrics_three_times(
    large_spark, odd_data, tmp_path
):
    assert (
        len(
            collect_metric_scans(
                large_spark, intake.merge_metric_extracts, odd_data, tmp_path
            )
        )
        == 3
    )


def test_matrices_are_converted_to_sparse_before_shuffle(spark, tmp_path):
    for split, text in (
        ("train", "3,1.1,1,0,0,0,1\n" * 2),
        ("test", "1,-2,0,0,1,1,0\n"),
    ):
        (tmp_path / f"split={split}").mkdir()
        (tmp_path / f"split={split}" / "matrix").write_text(text)
    df = read_matrices(Location(spark, str(tmp_path)), ["size"], ["colour", "shape"])
    assert values(df) == [("test", 1, -2.0, 2, 3, 1), ("train", 3, 1.1, 0, 4, 2)]
    shuffles = re.findall(
        r"Exchange .*", df._jdf.queryExecution().executedPlan().toString()
    )
    assert shuffles and not any(
        re.search("value#|fields#|runs#", shuffle) for shuffle in shuffles
    )
