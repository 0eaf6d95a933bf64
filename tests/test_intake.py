import csv
import re
from datetime import date, datetime
from functools import partial

import pytest

from slotcast.functions.nulls import NULL_TOKENS
from slotcast.plans.hourly import HOUR_ORDER, run_interval_dataset_from_files
from slotcast.plans.intake import (
    clean_extract,
    merge_metric_extracts,
    get_merged_metrics_table,
    read_headed_metrics,
    read_positional_metrics,
    get_undated_quarantine_table,
    validate_extracts,
)
from slotcast.sources.extract_lines import LAYOUTS, read_extract_lines
from slotcast.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    query,
    read_extract,
    read_saved_report,
    run_reference_statement,
    inject_failure_before_commit,
    values,
    versions,
    write_extracts,
)


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    return input_dir


def test_invalid_lines_are_quarantined_with_reason(spark, empty_data, files, work_dir):
    # Lines 4 to 7 are corrupted on purpose.
    lines = [
        "impressions,frozen_placement_id,metrics_day",
        "5,1,2024-03-01",
        "",
        '5,"1',
        "5,1",
        "5,,",
        "x,1,",
        "NA,2,",
    ]
    (files / "a.csv").write_text("\r\n".join(lines))
    (files / "b.csv").write_text("impressions\n5\n")
    metrics_df = read_headed_metrics(spark, empty_data, work_dir, files_dir=str(files))
    assert values(metrics_df.drop("file_name")) == [
        (2, 1, date(2024, 3, 1), 5),
        (8, 2, None, None),
    ]
    assert read_saved_report(work_dir, "intake/daily_metrics") == {
        "table_lines": 2,
        "quarantine_lines": 5,
    }
    (version,) = versions(work_dir, "intake/daily_metrics")
    quarantine_df = spark.read.parquet(f"{version}/outcome=quarantine")
    assert values(
        quarantine_df.selectExpr(
            "right(file_name, 5)", "file_line", "reason", "line_text"
        )
    ) == [
        ("a.csv", 4, "broken quoting", '5,"1'),
        ("a.csv", 5, "wrong field count", "5,1"),
        ("a.csv", 6, "no id", "5,,"),
        ("a.csv", 7, "unreadable impressions", "x,1,"),
        ("b.csv", 2, "unusable header", "5"),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, files):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for name in ("a", "b"):
        (files / name).write_text("".join(f"{number}\n" for number in range(1, 1_001)))
    lines_df = read_extract_lines(session, str(files), "hourly")
    assert lines_df.selectExpr(
        "count(*)", "count_if(file_line = bigint(line_text))"
    ).first() == (2_000, 2_000)


def test_column_order_is_configurable(spark, empty_data, files):
    (files / "a.csv").write_text("2024 03 01 05:00:00,7,1\n")
    column_order = ["metrics_hour", "impressions", "frozen_placement_id"]
    metrics_df = read_positional_metrics(
        spark, empty_data, files_dir=str(files), column_order=column_order
    )
    assert values(metrics_df.drop("file_name")) == [(1, 1, 7, datetime(2024, 3, 1, 5))]
    with pytest.raises(ValueError, match="column order"):
        read_positional_metrics(spark, empty_data, column_order=column_order[:2])


def write_headerless_extracts(output_dir, odd_data: str) -> dict[str, list[dict]]:
    """Write the four extracts as headerless CSV files and return their rows, sanitized to round-trip unchanged."""
    table_by_layout = {
        "hourly": "hourly_metrics",
        "placement": "placement_metadata",
        "content": "content_metadata",
        "properties": "placement_properties",
    }
    valid_timestamps = {
        None,
        *query("SELECT text FROM {readable_times}", odd_data)[0].to_pylist(),
    }

    def sanitize(value):
        if isinstance(value, float):
            return round(value, 2) if abs(value) < 1e9 else None
        return (
            None
            if value in NULL_TOKENS
            else re.sub("[\r\n]", " ", value) if isinstance(value, str) else value
        )

    rows_by_table = {}
    for layout, name in table_by_layout.items():
        rows = [
            {column: sanitize(value) for column, value in row.items()}
            for row in read_extract(odd_data, name)
        ]
        rows = [row for row in rows if row.get("metrics_hour") in valid_timestamps]
        rows_by_table[name] = [
            row for row in rows if row.get("frozen_content_id", 0) is not None
        ]
        (output_dir / layout).mkdir(parents=True)
        with (output_dir / layout / "lines.csv").open("w", newline="") as file:
            csv.writer(file).writerows(
                [row[field] for field in LAYOUTS[layout].fields]
                for row in rows_by_table[name]
            )
            # Append a deliberately malformed line.
            file.write('7,"never closed\n')
    return rows_by_table


@pytest.mark.parametrize(
    ("clean", "statement"),
    [(True, "interval_dataset"), (False, "interval_dataset_complete")],
)
def test_builds_hourly_dataset_from_headerless_files(
    spark, odd_data, tmp_path, work_dir, clean, statement
):
    rows_by_table = write_headerless_extracts(tmp_path / "files", odd_data)
    build = partial(
        run_interval_dataset_from_files,
        spark,
        str(tmp_path / "files"),
        work_dir,
        clean=clean,
    )
    expected = run_reference_statement(
        statement, write_extracts(tmp_path / "tables", **rows_by_table)
    ).drop_columns(list(HOUR_ORDER))
    assert expected.num_rows
    assert_same_rows(build(output_name="hours"), expected)
    quarantine_paths = (
        f"{version}/outcome=quarantine"
        for version in versions(work_dir, "intake/hours/*")
    )
    quarantine_df = spark.read.parquet(*quarantine_paths).select("file_line", "reason")
    assert values(quarantine_df) == sorted(
        (len(rows) + 1, "broken quoting") for rows in rows_by_table.values()
    )
    with pytest.raises(FileNotFoundError, match="content is absent"):
        build(output_name="hours", content_dir="not delivered")


def test_validation_quarantines_only_invalid_lines(spark, odd_data, work_dir):
    validate_extracts(spark, odd_data, work_dir)
    quarantine_df = Workspace(spark, work_dir).output("validation/quarantine").read()
    expected = query(
        "SELECT file_name, file_line FROM {checked_lines} WHERE status IN ('malformed', 'bad_value')",
        odd_data,
    )
    assert_same_rows(
        quarantine_df.where("reason IS NOT NULL").select("file_name", "file_line"),
        expected,
    )


def test_clean_extract_accepts_arbitrary_csv(spark, files, work_dir):
    (files / "ads").write_text('1,b,0.5\n2,"a, b",NA\nNA,b,1.5\n10,,2\n')
    cleaned_df = clean_extract(
        spark,
        str(files),
        work_dir,
        extract="ads",
        columns=["clicks", "page name", "share.net"],
    )
    assert values(cleaned_df) == [
        (1.0, "b", 0.5),
        (2.0, "a, b", 1.5),
        (2.0, "b", 1.5),
        (10.0, "b", 2.0),
    ]
    (csv_path,) = versions(work_dir, "clean/ads")[0].glob("*.csv")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == cleaned_df.columns and len(rows) == 4
    with pytest.raises(ValueError, match="together with its columns"):
        clean_extract(spark, str(files), extract="ads")


def test_interrupted_merge_stays_readable_and_resumes(spark, odd_data, work_dir):
    inject_failure_before_commit(work_dir, "merged_metrics/", after=1)
    with pytest.raises(InterruptedError):
        merge_metric_extracts(spark, odd_data, work_dir)
    assert values(
        get_merged_metrics_table(Workspace(spark, work_dir))
        .read()
        .select("extract_name")
        .distinct()
    ) == [""]
    for _ in range(2):
        assert_same_rows(
            merge_metric_extracts(spark, odd_data, work_dir),
            run_reference_statement("latest_metrics", odd_data),
        )
    assert len(versions(work_dir, "merged_metrics")) == 4
    quarantine_df = get_undated_quarantine_table(Workspace(spark, work_dir)).read()
    undated_rows = query(
        "FROM placement_metrics ANTI JOIN {readable_days} ON text = metrics_day",
        odd_data,
    )
    assert_same_rows(quarantine_df, undated_rows)
