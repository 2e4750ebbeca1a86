from pathlib import Path

import pytest

from strataweave.cli import build_parser, main
from strataweave.jobs import all_jobs, get_job_summary


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in all_jobs().items():
        assert f"`{name}` | {get_job_summary(job)}" in readme


def test_runs_job_with_job_specific_options(spark, sample_dir, tmp_path, capsys):
    output_path = str(tmp_path / "saved")
    main(["top_rated_titles", sample_dir, "--limit", "3", "--save", output_path])
    assert "average_rating" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 3


def test_option_types_are_inferred_from_defaults():
    parse = build_parser().parse_args
    assert parse(["refine_titles", "in", "--strict"]).strict is True
    assert parse(["approx_frequent_keys", "in", "--share", "0.5"]).share == 0.5
    assert parse(["products_of_brand_list", "in", "--exact", "a", "b"]).exact == [
        "a",
        "b",
    ]


def test_save_fails_if_path_exists(sample_dir, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["product_counts", sample_dir, "--save", str(tmp_path)])
