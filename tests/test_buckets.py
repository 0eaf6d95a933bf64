import re
from pathlib import Path

import pytest

from slotcast.plans.bucketing import bucket_metric_extracts
from slotcast.plans.hourly import hourly_profiles, join_hours
from slotcast.plans.training_set import join_metrics, placement_profiles
from slotcast.sources.buckets import BucketedRows
from slotcast.sources.files import Location
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    make_df,
    read_extract,
    values,
    versions,
    write_extracts,
)


def split_scans_by_shuffle(df) -> tuple[list[str], list[str]]:
    """Split the physical plan's file scans into those below an Exchange and those that are not."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    ancestors, scans = {}, ([], [])
    for line in filter(None, plan.splitlines()):
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = {
            node_depth: node
            for node_depth, node in ancestors.items()
            if node_depth < depth
        }
        if "FileScan" in line:
            scans[not any("Exchange" in node for node in ancestors.values())].append(
                line
            )
        ancestors[depth] = line
    return scans


@pytest.mark.parametrize(
    ("join", "profiles", "line"),
    [
        (join_metrics, placement_profiles, "metric_line"),
        (join_hours, hourly_profiles, "hour_line"),
    ],
)
def test_downstream_job_shuffles_only_hot_key_rows(
    large_spark, odd_data, work_dir, join, profiles, line
):
    bucket_metric_extracts(large_spark.newSession(), odd_data, work_dir)
    extracts = Extracts(large_spark, odd_data)
    bucketed_df, unbucketed_df = (
        join(extracts, profiles(extracts), workspace)
        for workspace in (Workspace(large_spark, work_dir), None)
    )
    shuffled_scans, (unshuffled_scan,) = (
        [scan for scan in scans if f"{line}#" in scan]
        for scans in split_scans_by_shuffle(bucketed_df)
    )
    assert (
        "SelectedBucketsCount: 8 out of 8" in unshuffled_scan
        and len(shuffled_scans) == 1
    )
    assert not any(
        f"{line}#" in scan for scan in split_scans_by_shuffle(unbucketed_df)[1]
    )
    assert_same_rows(bucketed_df.select(*unbucketed_df.columns), unbucketed_df)


def test_bucketed_copy_is_reused_until_extract_changes(
    spark, odd_data, tmp_path, work_dir
):
    data_dir = write_extracts(tmp_path / "extracts", odd_data)
    for _ in range(2):
        bucket_metric_extracts(spark, data_dir, work_dir)
    assert len(versions(work_dir, "buckets/*")) == 2

    write_extracts(
        Path(data_dir),
        odd_data,
        placement_metrics=read_extract(odd_data, "placement_metrics")[::2],
    )
    extracts = Extracts(spark, data_dir)
    joined_dfs = (
        join_metrics(extracts, placement_profiles(extracts), workspace)
        for workspace in (Workspace(spark, work_dir), None)
    )
    assert_same_rows(*joined_dfs)
    bucket_metric_extracts(spark, data_dir, work_dir)
    assert len(versions(work_dir, "buckets/placement_metrics")) == 2


def test_hot_and_null_keys_are_excluded_from_buckets(either_spark, tmp_path):
    df = either_spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = make_df(either_spark, key=[7, 7, 4, None, -1], name="abcde")
    table_dir = tmp_path / "it's 100% new"
    table = BucketedRows.write(
        df, "key", Location(either_spark, str(table_dir)), buckets=4
    )
    assert (
        values(table.busy_keys) == [None, 7]
        and len(list(table_dir.glob("others/part-*"))) == 4
    )
    assert values(table.join(lookup_df, "id")) == values(df.join(lookup_df, "key"))
