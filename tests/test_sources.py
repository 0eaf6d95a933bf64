import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotcast.session import get_shared_dir
from slotcast.sources.files import Location
from slotcast.sources.growing_tables import (
    RETAINED_VERSIONS,
    MAX_REFERENCED_VERSIONS,
    CsvSegmentedTable,
    DeliverySet,
    SegmentedTable,
    UpsertTable,
)
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, drop_scratch_tables, materialize
from tests.support import (
    make_df,
    read_saved_report,
    inject_failure_before_commit,
    values,
    versions,
)


def test_missing_extract_or_column_raises(spark, tmp_path):
    extract_dir = tmp_path / "with space"
    extract_dir.mkdir()
    pq.write_table(
        pa.table({"creative_id": [1], "intent": ["deal"]}),
        extract_dir / "creative_metadata.parquet",
    )
    extracts = Extracts(spark, str(extract_dir))
    assert values(extracts.read("creative_metadata", "intent")) == ["deal"]
    with pytest.raises(ValueError, match="creative_metadata has no column objective"):
        extracts.read("creative_metadata")
    with pytest.raises(FileNotFoundError, match="content_metadata is absent"):
        extracts.read("content_metadata")


def test_reads_extract_partitioned_by_column(spark, odd_data, tmp_path):
    metrics_df = (
        Extracts(spark, odd_data).read("placement_metrics").where("extract_name <> ''")
    )
    metrics_df.write.partitionBy("extract_name").parquet(
        str(tmp_path / "placement_metrics.parquet")
    )
    partitioned_extracts = Extracts(spark, str(tmp_path))
    assert values(partitioned_extracts.read("placement_metrics")) == values(metrics_df)
    assert partitioned_extracts.read("placement_metrics", "impressions").columns == [
        "impressions"
    ]


def test_csv_extracts_get_line_numbers_in_file_order(either_spark, tmp_path):
    csv_dir = tmp_path / "metrics.csv"
    csv_dir.mkdir()
    (csv_dir / "week2").write_text(
        "impressions,frozen_placement_id,metrics_day\nNA,3,2024-03-11\n"
    )
    (csv_dir / "week1").write_text(
        "impressions,frozen_placement_id,metrics_day\n7,9,2024-03-04\n5,1,\n"
    )
    extracts = Extracts(
        either_spark, str(tmp_path), files={"placement_metrics": "metrics.csv"}
    )
    expected = [
        (1, "week1", 9, "2024-03-04", 7),
        (2, "week1", 1, None, 5),
        (3, "week2", 3, "2024-03-11", None),
    ]
    assert values(extracts.read("placement_metrics")) == expected


def test_scratch_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_drop_scratch_tables_ignores_outputs_and_derived_dataframes(spark, work_dir):
    scratch_df = materialize(spark.range(3))
    output_df = Workspace(spark, work_dir).output("numbers").write(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in scratch_df.inputFiles()]
    drop_scratch_tables(output_df, scratch_df.where("id > 0"))
    assert all(file.exists() for file in files)
    drop_scratch_tables(scratch_df, scratch_df)
    assert not any(file.exists() for file in files) and output_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_local_session_creates_shared_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        Path(get_shared_dir(local_session)).is_dir()
        and get_shared_dir(local_session) == checkpoint_dirs[1]
    )


def test_workspace_location_is_unique_unless_configured(spark, work_dir):
    assert Workspace(spark).location != Workspace(spark).location
    session = spark.newSession()
    session.conf.set("spark.slotcast.workDir", work_dir)
    assert Workspace(session).location.path == work_dir


def test_only_committed_version_replaces_previous_output(spark, work_dir):
    output = Workspace(spark, work_dir).output("numbers")
    with pytest.raises(FileNotFoundError):
        output.read()
    output.write(spark.range(1))
    inject_failure_before_commit(work_dir, "numbers")
    with pytest.raises(InterruptedError):
        output.write(spark.range(2))
    assert values(output.read()) == [0]
    output.write(spark.range(3))
    assert values(output.read()) == [0, 1, 2]
    assert read_saved_report(work_dir, "numbers") == {"rows": 3, "columns": 1}


def test_segment_append_is_idempotent(spark, tmp_path):
    df = make_df(spark, name=["", "a/b", "a b", "..", "left out"], n=range(5))
    table = SegmentedTable(Location(spark, str(tmp_path)), df.schema)
    assert values(table.read()) == []
    table.append("a b", make_df(spark, name=["a b"], n=[99]))
    for _ in range(2):
        table.append_each(df, "name", ["", "a/b", "a b", "..", "without rows"])
    assert values(table.read()) == [("", 0), ("..", 3), ("a b", 99), ("a/b", 1)]
    assert table.has("without rows") and not table.has("left out")


def test_csv_segments_round_trip_all_values_except_null_tokens(spark, tmp_path):
    preserved = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        "\t",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "#c",
    ]
    preserved += ["\N{BYTE ORDER MARK}x", "\0", "x" * 100_000, " NA"]
    texts = [*preserved, "", "NA", "#N/A", "null", None]
    numbers = [2**63 - 1 - i for i in range(len(texts))]
    df = make_df(spark, text=texts, number=numbers, share=[1 / 3] * len(texts))
    table = CsvSegmentedTable(Location(spark, str(tmp_path)), df.schema)
    table.append("only", df)
    assert table.read().orderBy(F.desc("number")).collect() == [
        (text if text in preserved else None, number, 1 / 3)
        for text, number in zip(texts, numbers)
    ]
    with next(tmp_path.rglob("part-*.csv")).open(newline="") as file:
        assert next(csv.reader(file)) == df.columns


def make_count_table(spark, base_dir: Path) -> UpsertTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return UpsertTable(
        Location(spark, str(base_dir / "table")),
        "key bigint, n bigint",
        "key div 10",
        sum_by_key,
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_count_table(spark, tmp_path)
    table.upsert("first", make_df(spark, key=[1, 2, 11, -15], n=[1, 1, 1, 1]))
    for _ in range(2):
        table.upsert("second", make_df(spark, key=[2, 31], n=[5, 5]))
    assert values(table.read()) == [(-15, 1), (1, 1), (2, 6), (11, 1), (31, 5)]
    _, second_version = versions(tmp_path, "table")
    assert sorted(
        partition_dir.name for partition_dir in second_version.glob("part=*")
    ) == ["part=0", "part=3"]


@pytest.mark.long_chain
def test_upsert_table_stays_bounded_over_200_batches_and_survives_restart(
    spark, tmp_path
):
    def upsert_batch(table: UpsertTable, batch_id: int) -> None:
        keys = [0, 10 + batch_id % 40 * 10]
        updates_df = spark.range(2, numPartitions=1).selectExpr(
            f"id * {keys[1]} AS key", "1L AS n"
        )
        table.upsert(f"batch {batch_id}", updates_df, [key // 10 for key in keys])

    table = make_count_table(spark, tmp_path)
    sizes = []
    for batch_id in range(200):
        upsert_batch(table, batch_id)
        if batch_id == 199 - (RETAINED_VERSIONS - 1):
            old_snapshot_df = table.read()
        sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        )
        assert (
            len(versions(tmp_path, "table"))
            <= MAX_REFERENCED_VERSIONS + RETAINED_VERSIONS
        )
    assert max(sizes[120:]) <= 1.1 * max(sizes[40:120])
    assert values(old_snapshot_df.where("key = 0")) == [
        (0, 200 - (RETAINED_VERSIONS - 1))
    ]

    files_before_restart = set(tmp_path.rglob("*"))
    restarted_table = make_count_table(spark, tmp_path)
    for batch_id in (0, *range(199, 202 + RETAINED_VERSIONS)):
        upsert_batch(restarted_table, batch_id)
    assert values(restarted_table.read().where("key = 0")) == [
        (0, 202 + RETAINED_VERSIONS)
    ]
    assert restarted_table.read().selectExpr("count(*)", "sum(n)").first() == (
        41,
        2 * (202 + RETAINED_VERSIONS),
    )
    assert files_before_restart <= set(tmp_path.rglob("*"))


def test_delivery_set_merges_consecutive_numbers_into_ranges():
    added = ["b 3", "b 1", "b 2", "b 9", "w07", "w08", "", "plain", "0"]
    not_added = ["b 0", "b 4", "b 02", "w7", "b", "1"]
    deliveries = DeliverySet()
    for name in added:
        deliveries.add(name)
    assert [name for name in added + not_added if name in deliveries] == added
    assert sorted(deliveries.ranges) == [
        ("", 0, 0),
        ("b ", 1, 3),
        ("b ", 9, 9),
        ("w0", 7, 8),
    ]
