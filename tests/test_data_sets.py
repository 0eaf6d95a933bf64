"""Tests for the side effects of jobs that write datasets: reports, output reuse and failure recovery."""

import pytest
from pyspark.errors import PySparkException

from slotcast.operators.populations import exclude_components
from slotcast.plans.hourly import (
    build_interval_dataset,
    build_language_interval_dataset,
    parse_schedule_times,
    run_interval_dataset,
)
from slotcast.plans.training_set import (
    append_training_file,
    build_multi_extract_training_set,
    build_training_set,
    build_training_set_fill_after,
    build_sliced_training_table,
)
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    make_df,
    query,
    read_extract,
    read_saved_report,
    run_reference_statement,
    inject_failure_before_commit,
    values,
    versions,
    write_extracts,
)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (build_training_set, "training_set"),
        (build_training_set_fill_after, "training_set_fill_after"),
    ],
)
def test_uncommitted_table_is_rebuilt_and_committed_table_is_reused(
    spark, odd_data, work_dir, job, name
):
    inject_failure_before_commit(work_dir, f"work/{name}/")
    with pytest.raises(InterruptedError):
        job(spark, odd_data, work_dir)
    expected = run_reference_statement(name, odd_data)
    assert_same_rows(job(spark, odd_data, work_dir), expected)
    assert_same_rows(job(spark, f"{work_dir}/no extracts here", work_dir), expected)
    assert read_saved_report(work_dir, name) == {
        "rows": expected.num_rows,
        "columns": 23,
    }


def test_saved_container_labels_are_stable_when_extracts_change(
    spark, odd_data, tmp_path, work_dir
):
    inject_failure_before_commit(work_dir, "work/training_set/")
    with pytest.raises(InterruptedError):
        build_training_set(spark, odd_data, work_dir)
    properties = [
        row | {"property_line": -row["property_line"]}
        for row in read_extract(odd_data, "placement_properties")
    ]
    properties.append(
        {
            "property_line": -(2**60),
            "frozen_placement_id": 7,
            "container_id": "brand new",
        }
    )
    changed_dir = write_extracts(
        tmp_path / "changed", odd_data, placement_properties=properties
    )
    labels = dict(
        build_training_set(spark, changed_dir, work_dir)
        .select("container_id", "container_id_label")
        .collect()
    )
    saved_codes = query(
        "SELECT category, code FROM {first_seen_dictionaries} WHERE column_name = 'container_id'",
        odd_data,
    )
    assert labels.pop("brand new") == saved_codes.num_rows + 1
    assert labels.items() <= set(zip(*saved_codes.to_pydict().values()))


def test_extracts_can_be_processed_incrementally(spark, odd_data, work_dir):
    subset_df = build_multi_extract_training_set(
        spark, odd_data, work_dir, metric_extracts=["w/1"]
    )
    assert values(subset_df.select("extract_name")) == ["w/1"]
    full_df = build_multi_extract_training_set(spark, odd_data, work_dir)
    assert_same_rows(
        full_df, run_reference_statement("multi_extract_summary", odd_data)
    )
    assert len(versions(work_dir, "multi_extract_training_set/*")) == 4


def test_missing_extract_is_rejected(spark, odd_data):
    with pytest.raises(ValueError, match="next week"):
        build_multi_extract_training_set(
            spark, odd_data, metric_extracts=["w/1", "next week"]
        )


def test_csv_output_resumes_after_failure_and_is_replaced_on_rerun(
    spark, odd_data, work_dir
):
    inject_failure_before_commit(work_dir, "work/training_file/", after=2)
    with pytest.raises(InterruptedError):
        append_training_file(spark, odd_data, work_dir)
    for run in (1, 2):
        assert_same_rows(
            append_training_file(spark, odd_data, work_dir),
            run_reference_statement("training_set_through_csv", odd_data),
        )
        assert len(versions(work_dir, "training_file/v*/piece-*")) == 4 * run


def test_sliced_build_recomputes_only_uncommitted_slices(
    either_spark, odd_data, work_dir
):
    extracts = Extracts(either_spark, odd_data)
    workspace = Workspace(either_spark, work_dir)
    inject_failure_before_commit(work_dir, "work/sliced_training_set/", after=1)
    with pytest.raises(InterruptedError):
        build_sliced_training_table(extracts, workspace, slices=3)
    assert_same_rows(
        build_sliced_training_table(extracts, workspace, slices=3),
        run_reference_statement("training_set", odd_data),
    )
    assert len(versions(work_dir, "sliced_training_set/v*/piece-*")) == 3


@pytest.mark.parametrize("others", [0, 2_000])
def test_null_component_is_kept_regardless_of_exclusion_list_size(spark, others):
    exclusions_df = make_df(
        spark, component_name=["Stub", None, *map(str, range(others))]
    )
    assert values(
        exclude_components(
            make_df(spark, component_name=["Stub", "stub", None]), exclusions_df
        )
    ) == [None, "stub"]


def test_hourly_dataset_reports_unparseable_timestamps_and_is_idempotent(
    spark, odd_data, work_dir
):
    for _ in range(2):
        build_interval_dataset(spark, odd_data, work_dir)
    assert_same_rows(
        Workspace(spark, work_dir).output("interval_dataset").read(),
        run_reference_statement("interval_dataset", odd_data),
    )
    counts_sql = """
        SELECT count(lines.metrics_hour) - count(rows.metrics_hour) AS unreadable_metrics_hour,
               count(properties.start_date) - count(rows.start_date) AS unreadable_start_date,
               count(properties.end_date) - count(rows.end_date) AS unreadable_end_date,
               count(*) AS rows, 19 AS columns
        FROM {interval_dataset} AS rows
        JOIN hourly_metrics AS lines USING (hour_line)
        JOIN placement_properties AS properties USING (property_line)"""
    assert [read_saved_report(work_dir, "interval_dataset")] == query(
        counts_sql, odd_data
    ).to_pylist()
    with pytest.raises(ValueError, match="output name"):
        run_interval_dataset(spark, odd_data, clean=True, output_name="")


def test_language_join_can_be_disabled(spark, odd_data):
    assert_same_rows(
        build_language_interval_dataset(spark, odd_data, language=False),
        run_reference_statement("filled_hours", odd_data),
    )


def test_strict_schedule_parsing_fails_on_invalid_timestamps(spark, odd_data):
    with pytest.raises(PySparkException, match="unreadable time"):
        parse_schedule_times(spark, odd_data, strict=True).collect()
