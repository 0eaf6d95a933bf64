import os
from pathlib import Path

import pytest

from slotcast.plans.bucketing import run_bucketing
from slotcast.sources.bucketed_extracts import (
    BUCKET_KEY,
    read_bucketed_metrics,
    sync_bucketed_extract,
)
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    make_df,
    inject_failure_before_commit,
    values,
    versions,
    write_extract,
)
from tests.test_buckets import split_scans_by_shuffle

EXTRACT_NAME = "placement_metrics"


class DeliveryHarness:
    """A landing directory for daily metric files, plus the workspace that holds their bucketed copy."""

    def __init__(self, spark, data_dir: Path):
        self.spark = spark
        self.folder = data_dir
        self.lines = 0
        self.extracts = Extracts(spark, str(data_dir))
        self.workspace = Workspace(spark, str(data_dir / "work"))

    def add(
        self, file_stem: str, num_rows: int, busy: int = 7, written: int | None = None
    ) -> Path:
        """Write a metrics file in which a third of the rows belong to the hot key ``busy``."""
        path = self.folder / f"{EXTRACT_NAME}.parquet" / f"{file_stem}.parquet"
        line_numbers = range(self.lines, self.lines + num_rows)
        rows = (
            {
                "metric_line": line,
                BUCKET_KEY: line % 100 if line % 3 else busy,
                "impressions": line,
            }
            for line in line_numbers
        )
        write_extract(path, EXTRACT_NAME, rows)
        self.lines += num_rows
        os.utime(path, (written or self.lines,) * 2)
        return path

    def refresh(self, buckets: int = 4):
        return sync_bucketed_extract(
            self.extracts, self.workspace, EXTRACT_NAME, buckets
        )

    def current(self):
        return read_bucketed_metrics(self.extracts, self.workspace, EXTRACT_NAME)

    def checked_join(self):
        lookup_df = make_df(
            self.spark, frozen_placement_id=[7, 8, *range(90)], name=map(str, range(92))
        )
        joined_df = self.current().join(lookup_df, "metric_line")
        assert_same_rows(
            joined_df.select("*"),
            self.extracts.read(EXTRACT_NAME).join(lookup_df, BUCKET_KEY),
        )
        return joined_df


def test_join_avoids_shuffling_segments_and_includes_late_files(large_spark, tmp_path):
    harness = DeliveryHarness(large_spark, tmp_path / "it's 100% new")
    harness.add("first", 3_000)
    harness.refresh()
    harness.add("second", 300, busy=8)
    assert [
        values(segment.busy_keys) for segment in harness.refresh(buckets=5).segments
    ] == [[7], [8]]
    harness.add("moved in with an old date", 200, written=1)

    _, unshuffled_scans = split_scans_by_shuffle(harness.checked_join())
    assert (
        len(
            [
                scan
                for scan in unshuffled_scans
                if "SelectedBucketsCount: 4 out of 4" in scan
            ]
        )
        == 2
    )
    assert harness.current().late.count() == 200


def test_refresh_does_not_reread_rows_of_ingested_files(spark, tmp_path):
    harness = DeliveryHarness(spark, tmp_path)
    first_file = harness.add("first", 3_000)
    harness.refresh()
    # Simulate corruption: zero out the data pages but preserve the footer, file size and mtime.
    content = first_file.read_bytes()
    original_stat = first_file.stat()
    first_file.write_bytes(content[:4] + bytes(9_000) + content[9_004:])
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    harness.add("second", 300)
    assert [
        segment.others.count() + segment.busy.count()
        for segment in harness.refresh().segments
    ] == [3_000, 300]


def test_similar_sized_segments_are_compacted_and_full_rewrite_uses_new_bucket_count(
    spark, tmp_path
):
    harness = DeliveryHarness(spark, tmp_path)
    segment_counts = []
    for week, num_rows in enumerate((6_000, 900, 900, 2_000)):
        harness.add(f"week{week}", num_rows)
        segment_counts.append(len(harness.refresh(buckets=2 + week).segments))
    assert segment_counts == [1, 2, 2, 1]
    assert (
        len(list(versions(tmp_path / "work", "buckets/*")[-1].glob("others/part-*")))
        == 5
    )
    harness.checked_join()


def test_interrupted_refresh_does_not_lose_or_duplicate_rows(spark, tmp_path):
    harness = DeliveryHarness(spark, tmp_path)
    harness.add("first", 3_000)
    harness.refresh()
    harness.add("second", 300, busy=8)
    inject_failure_before_commit(str(tmp_path), "buckets")
    with pytest.raises(InterruptedError):
        harness.refresh()
    harness.checked_join()

    write_extract(tmp_path / "hourly_metrics.parquet", "hourly_metrics", [])
    counts = run_bucketing(spark, str(tmp_path), str(tmp_path / "work")).toPandas()
    assert (len(counts), counts.lines.sum(), counts.impressions.sum()) == (
        100,
        3_300,
        sum(range(3_300)),
    )
    assert (
        sorted(counts[counts.is_busy][BUCKET_KEY]) == [7, 8]
        and harness.current().late is None
    )


def test_replaced_file_invalidates_bucketed_copy(spark, tmp_path):
    harness = DeliveryHarness(spark, tmp_path)
    harness.add("first", 300)
    harness.add("second", 300)
    harness.refresh()
    harness.add("first", 300)
    assert harness.current() is None
    harness.refresh()
    harness.checked_join()


def test_new_csv_file_invalidates_bucketed_copy_because_line_numbers_shift(
    spark, tmp_path
):
    harness = DeliveryHarness(spark, tmp_path)
    csv_dir = tmp_path / f"{EXTRACT_NAME}.csv"
    csv_dir.mkdir()
    for file_stem, placement_id in (("b", 7), ("a", 8)):
        (csv_dir / f"{file_stem}.csv").write_text(
            f"{BUCKET_KEY},metrics_day,impressions\n{placement_id},2024-02-05,3\n"
        )
        assert harness.current() is None
        harness.refresh()
    harness.checked_join()
