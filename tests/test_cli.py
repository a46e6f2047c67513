"""Tests for the command-line interface."""

from pathlib import Path

from slotwise import cli
from tests.support import read_rows


def test_options_match_job_parameters():
    arguments = (
        "train_ctr_model data --hidden-layers 32 16 --dropout 0.1 --output-dir out"
    )
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.hidden_layers, options.dropout, options.output_dir) == (
        [32, 16],
        0.1,
        "out",
    )
    assert options.epochs == 20


def test_help_lists_every_job():
    text = cli.build_parser().format_help()
    assert all(name in text for name in cli.jobs())


def test_docs_list_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(f"`{name}`" in text for name in cli.jobs())


def test_job_runs_and_saves_result(spark, tiny_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output_path = f"{tmp_path}/top.parquet"
    cli.main(["top_categories", tiny_tables, "--count", "3", "--save-as", output_path])
    assert [row["category_rank"] for row in read_rows(tmp_path, "top")] == [1, 2, 3]
