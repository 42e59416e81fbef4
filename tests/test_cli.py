import pytest

from cohortlens.catalog import JOBS
from cohortlens.cli import build_parser, main
from cohortlens.functions.risk import TierThresholds
from cohortlens.operators.listings import PageRequest


def test_runs_job_then_prints_and_saves_result(spark, small_dir, tmp_path, capsys):
    main(
        [
            "scorecard_watchlist",
            small_dir,
            "--size",
            "3",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert "counseling_track" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_parses_options_into_job_parameters():
    parser = build_parser()
    options = parser.parse_args(
        [
            "publish_risk_table",
            "in",
            "--output-dir",
            "12",
            "--cuts",
            '{"critical": 0.9}',
        ]
    )
    assert (options.output_dir, options.cuts) == ("12", TierThresholds(critical=0.9))
    assert "top_factors" not in options
    assert parser.parse_args(
        ["list_students", "in", "--pages", '[{"tier": "High"}]']
    ).pages == [PageRequest(tier="High")]


def test_invalid_option_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["list_students", "in", "--pages", '[{"limit": 0}]'])
    assert "limit must be between 1 and 500" in capsys.readouterr().err


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(build_parser().format_help().split())
