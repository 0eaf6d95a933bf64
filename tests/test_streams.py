from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from slotcast.session import together
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize
from slotcast.streaming.arrivals import BATCH_BYTES_SETTING, process_available_batches
from slotcast.streaming.monitoring import (
    CHUNKS_PER_PARTITION,
    read_running_confusion_matrix,
    stream_chunk_metrics,
    stream_prediction_range,
)
from slotcast.streaming.scoring import ScoreLog, stream_predict_then_learn
from slotcast.streaming.tables import (
    stream_container_dictionary,
    stream_daily_totals,
    stream_training_set,
    get_invalid_hour_log,
)
from tests.support import (
    assert_same_rows,
    query,
    read_extract,
    get_sample_data_dir,
    run_reference_statement,
    inject_failure_before_commit,
    values,
    versions,
    write_extract,
)


def delete_last_commit(work_dir: str) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = Path(work_dir).glob("streams/*/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    assert last_commit.name == "2"
    for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        file.unlink()


def test_single_file_replays_in_deterministic_ascending_batches(
    spark, large_spark, data_dir, work_dir
):
    def replay(session, name: str) -> list[tuple]:
        batch_stats = []

        def record_batch(batch_df, _batch_id: str) -> None:
            batch_stats.append(
                batch_df.selectExpr(
                    "min(metric_line)", "max(metric_line)", "count(*)"
                ).first()
            )

        state = Workspace(session, work_dir) / name
        process_available_batches(
            Extracts(session, data_dir),
            "placement_metrics",
            ("metric_line",),
            state,
            record_batch,
            batches=4,
        )
        return batch_stats

    batches = replay(spark, "first")
    assert batches == replay(large_spark, "second")
    assert all(earlier[1] < later[0] for earlier, later in pairwise(batches))
    row_count = len(read_extract(data_dir, "placement_metrics"))
    assert [size for _, _, size in batches] == pytest.approx(
        [row_count / 4] * 4, rel=0.02
    )


def test_directory_batches_respect_byte_limit_and_drop_scratch_tables(
    spark, tmp_path, work_dir
):
    for i in range(6):
        file = tmp_path / "hourly_metrics.parquet" / f"{i}.parquet"
        write_extract(
            file, "hourly_metrics", [{"hour_line": i, "frozen_placement_id": 1}]
        )
    session = spark.newSession()
    batch_sizes = []
    scratch_files = []
    session.conf.set(BATCH_BYTES_SETTING, 2 * file.stat().st_size)

    def record_batch(batch_df, _batch_id: str) -> None:
        (scratch_df,) = together(session, lambda: materialize(batch_df))
        batch_sizes.append(scratch_df.count())
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in scratch_df.inputFiles()
        )
        assert scratch_files[-1].exists()

    state = Workspace(session, work_dir) / "stream"
    process_available_batches(
        Extracts(session, str(tmp_path)),
        "hourly_metrics",
        ("hour_line",),
        state,
        record_batch,
        batches=1,
    )
    assert batch_sizes == [2, 2, 2] and not any(path.exists() for path in scratch_files)


def test_new_chunks_do_not_rewrite_earlier_partitions(spark, tmp_path, work_dir):
    base_row = {"run_name": "run", "learning_type": "classification", "actual": 1}
    for i in range(2):
        row = base_row | {
            "chunk_no": 1 + i * CHUNKS_PER_PARTITION,
            "prediction": float(i),
        }
        write_extract(
            tmp_path / "prediction_log.parquet" / f"{i}.parquet",
            "prediction_log",
            [row],
        )
        metrics_df = stream_chunk_metrics(spark, str(tmp_path), work_dir)
    assert values(metrics_df.select("running_n", "running_accuracy")) == [
        (1, 0.0),
        (2, 0.5),
    ]
    assert [
        spark.read.parquet(str(version)).count()
        for version in versions(work_dir, "streams/*/chunks")
    ] == [1, 1]


def test_late_arriving_files_update_daily_totals(spark, odd_data, tmp_path, work_dir):
    rows = read_extract(odd_data, "hourly_metrics")
    for i in range(2):
        write_extract(
            tmp_path / "hourly_metrics.parquet" / f"{i}.parquet",
            "hourly_metrics",
            rows[i::2],
        )
        totals_df = stream_daily_totals(spark, str(tmp_path), work_dir)
    assert_same_rows(totals_df, run_reference_statement("daily_totals", odd_data))
    quarantine_df = get_invalid_hour_log(Workspace(spark, work_dir)).read()
    invalid_rows = query(
        "FROM hourly_metrics ANTI JOIN {readable_times} ON text = metrics_hour",
        odd_data,
    )
    assert_same_rows(quarantine_df, invalid_rows)


def test_container_codes_are_stable_across_batches(spark, tmp_path, work_dir):
    deliveries = [{50: "b", 40: "a", 60: "b"}, {1: "b", 3: "c", 2: None}]
    for i, delivery in enumerate(deliveries):
        rows = [
            {"property_line": line, "container_id": container}
            for line, container in delivery.items()
        ]
        write_extract(
            tmp_path / "placement_properties.parquet" / f"{i}.parquet",
            "placement_properties",
            rows,
        )
        dictionary_df = stream_container_dictionary(spark, str(tmp_path), work_dir)
    assert values(dictionary_df) == [
        ("a", 1, 40, 1),
        ("b", 2, 1, 3),
        ("c", 4, 3, 1),
        ("missing", 3, 2, 1),
    ]


def test_streaming_confusion_matrix_matches_batch_result(spark, odd_data, work_dir):
    stream_chunk_metrics(spark, odd_data, work_dir, batches=2)
    assert_same_rows(
        read_running_confusion_matrix(Workspace(spark, work_dir)),
        run_reference_statement("confusion_matrix", odd_data),
    )


def test_each_batch_is_scored_before_training_on_it(spark, work_dir):
    data_dir = get_sample_data_dir("sf0.01")
    inject_failure_before_commit(work_dir, "stage-000002")
    with pytest.raises(StreamingQueryException, match="the job was stopped"):
        stream_predict_then_learn(spark, data_dir, work_dir)
    stream_predict_then_learn(spark, data_dir, work_dir)
    delete_last_commit(work_dir)
    scored_df = stream_predict_then_learn(spark, data_dir, work_dir)

    labels_sql = "SELECT metric_line, property_line, (impressions >= 10)::INT AS label FROM {control_rows}"
    expected = query(labels_sql, data_dir)
    assert_same_rows(scored_df.select(*expected.column_names), expected)
    assert len(versions(work_dir, "streams/*/model/stage-*")) == 3
    (_, first_batch), *later_batches = scored_df.toPandas().groupby("model_stages")
    assert first_batch.probability.isna().all() and [
        stages for stages, _ in later_batches
    ] == [1, 2]
    accuracies = [(batch.predicted == batch.label).mean() for _, batch in later_batches]
    assert all(
        1 - accuracy <= 0.8 * (1 - first_batch.label.mean()) for accuracy in accuracies
    )
    accuracy_log_df = (
        ScoreLog(Workspace(spark, work_dir) / "streams/predict_then_learn")
        .accuracy.read()
        .orderBy("batch")
    )
    assert [row.accuracy for row in accuracy_log_df.collect()] == pytest.approx(
        accuracies
    )
