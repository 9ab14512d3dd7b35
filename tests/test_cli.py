"""Tests for the command-line interface."""

from datetime import date

import pytest

from cohortlab import catalog, cli


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog.queries())


def test_parameters_become_typed_options():
    parse = cli.build_parser().parse_args
    options = parse(
        ["budget_reallocation", "in", "--as-of", "2025-06-30", "--max-shift", "0.2"]
    )
    assert (options.as_of, options.max_shift) == (date(2025, 6, 30), 0.2)
    options = parse(
        [
            "mail_drop_build",
            "in",
            "--out-dir",
            "out",
            "--drop-ids",
            "a",
            "b",
            "--size",
            "9",
        ]
    )
    assert (options.out_dir, options.drop_ids, options.size) == ("out", ["a", "b"], 9)


def test_prints_report(spark, small_dir, capsys):
    cli.main(["acquisition_economics", small_dir, "--display-headings", "--rows", "2"])
    assert "Loss at Acquisition per Customer" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_save_writes_all_rows(spark, small_dir, tmp_path, file_format):
    cli.main(
        ["cohort_spine", small_dir, "--save", str(tmp_path), "--format", file_format]
    )
    assert (
        spark.read.load(
            str(tmp_path / f"cohort_spine.{file_format}"), file_format, header=True
        ).count()
        == 360
    )


def test_job_without_out_dir_prints_output_path(spark, small_dir, capsys):
    cli.main(["margin_cube", small_dir])
    out_dir = capsys.readouterr().err.removeprefix("Writing to ").strip()
    assert not spark.read.parquet(f"{out_dir}/margin_cube.parquet").isEmpty()


@pytest.mark.parametrize(
    ("name", "option", "value"),
    [
        ("assign_holdout", "--mailed-share", "80"),
        ("budget_reallocation", "--max-shift", "20"),
        ("mail_drop_build", "--drop-ids", "no_such_drop"),
    ],
)
def test_invalid_option_raises_with_value_in_message(
    spark, small_dir, name, option, value
):
    with pytest.raises(ValueError, match=value):
        cli.main([name, small_dir, option, value])
