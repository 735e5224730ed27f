"""Tests for the command-line interface."""

import pytest

from starcast import cli
from starcast.olap import queries
from tests.support import collect_multiset


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "-dir" in capsys.readouterr().out


def test_passes_typed_options_to_job(spark, awkward_dir, awkward_store, tmp_path):
    dir_args = ["--staging-dir", awkward_dir, "--store-dir", awkward_store.root]
    options = [
        "--years",
        "2019",
        "2019",
        "--months",
        "12",
        "12",
        "--min-temperature",
        "-5",
    ]
    cli.main(["olap_dice", *dir_args, *options, "--output", str(tmp_path / "dice")])
    expected_df = queries.olap_dice(
        spark, awkward_dir, None, (2019, 2019), (12, 12), -5
    )
    assert (
        collect_multiset(spark.read.parquet(str(tmp_path / "dice")))
        == collect_multiset(expected_df)
        != {}
    )


def test_prints_result_when_output_dir_is_omitted(spark, awkward_dir, capsys):
    cli.main(
        [
            "approx_review_length_quantiles",
            "--staging-dir",
            awkward_dir,
            "--percents",
            "75",
        ]
    )
    assert "| 75|" in capsys.readouterr().out.replace("  ", "")


def test_missing_store_dir_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["merge_reviews", "--staging-dir", "somewhere"])
    assert "--store-dir" in capsys.readouterr().err
