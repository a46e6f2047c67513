"""Tests for staging intermediate results in the directory shared by all executors."""

from types import SimpleNamespace

import pytest

from slotwise.sources import files
from slotwise.sources.workspace import (
    resolve_output_dir,
    get_shared_dir,
    stage,
    run_staged_steps,
    staging_scope,
)


def test_staged_tables_and_default_outputs_use_shared_dir(spark):
    staged_df = stage(spark.range(5))
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert staged_df.count() == 5
    assert all(shared_dir in path for path in staged_df.inputFiles())
    assert (
        shared_dir
        in resolve_output_dir(spark, None, "job")
        != resolve_output_dir(spark, None, "job")
    )


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(5))
    with staging_scope():
        (scoped_path,) = stage(outer_df.coalesce(1)).inputFiles()
    assert outer_df.count() == 5 and not files.exists(spark, scoped_path)


def test_staged_steps_delete_previous_output_and_preserve_input(spark):
    input_df = stage(spark.range(5))
    results = run_staged_steps(
        input_df, [lambda df: df.selectExpr("id + 1 AS id").coalesce(1)] * 3
    )
    output_paths = [result_df.inputFiles()[0] for result_df in results]
    assert [files.exists(spark, path) for path in output_paths] == [False, False, True]
    assert (
        input_df.count() == 5
        and spark.read.parquet(output_paths[-1]).agg({"id": "min"}).first()[0] == 3
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
