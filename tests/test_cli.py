import json

import pytest

from slotcast.cli import build_parser, discover_jobs, main
from tests.support import assert_same_rows, run_reference_statement, values, versions


def test_job_runs_from_command_line(spark, odd_data, tmp_path, work_dir):
    result_dir = str(tmp_path / "result")
    options = [
        "--work-dir",
        work_dir,
        "--no-clean",
        "--output-name",
        "hours",
        "--result-dir",
        result_dir,
    ]
    main(["run_interval_dataset", odd_data, *options])
    assert_same_rows(
        spark.read.parquet(result_dir),
        run_reference_statement("interval_dataset_complete", odd_data),
    )
    assert len(versions(work_dir, "hours")) == 1


def test_options_match_job_signature():
    options = build_parser().parse_args(
        ["approx_impression_quantiles", "folder", "--percents", "10", "90"]
    )
    expected = {
        "job": "approx_impression_quantiles",
        "data_dir": "folder",
        "percents": [10, 90],
        "result_dir": None,
    }
    assert vars(options) == expected


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for arguments in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
        assert capsys.readouterr().out.startswith("usage: slotcast")


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "folder"],
        ["clean_extract"],
        ["run_interval_dataset", "folder", "--clean"],
        [
            "run_threshold_classifier",
            "folder",
            "--learning-rate",
            "0.3",
            "--max-depth",
            "4",
        ],
        [
            "run_container_regressor",
            "folder",
            "--learning-rate",
            "0.3",
            "--max-depth",
            "4",
            "--clean",
        ],
        ["run_tuning", "folder"],
    ],
)
def test_unknown_jobs_and_missing_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
