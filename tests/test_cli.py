"""Tests for the command-line interface."""

from datetime import date

from pricemart import cli
from pricemart.catalog import JOBS
from tests.builders import append_raw_files
from tests.worked_example import TABLES


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_parser_converts_option_types_and_omits_unset_options():
    argv = [
        "build_all",
        "--data-dir",
        "feeds",
        "--run-date",
        "2024-03-05",
        "--full-refresh",
    ]
    assert vars(cli.build_parser().parse_args(argv)) == {
        "job": "build_all",
        "data_dir": "feeds",
        "run_date": date(2024, 3, 5),
        "full_refresh": True,
    }


def test_save_to_writes_result_as_parquet(spark, tmp_path):
    data_dir = append_raw_files(tmp_path, **TABLES)
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "stream_current_prices",
            "--data-dir",
            data_dir,
            "--files-per-batch",
            "1",
            "--save-to",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 6
