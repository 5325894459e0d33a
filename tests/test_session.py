"""Tests for session tuning, materialization and resource cleanup."""

from types import SimpleNamespace

import pytest

from bidweave.execution import cached, run_concurrently
from bidweave.session import TUNING_SETTINGS, tuned
from bidweave.sources.files import Files
from bidweave.sources.workspace import (
    make_loop_materializer,
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
    scratch_tables,
    shared_folder,
)
from tests.comparing import values


def is_stored(table) -> bool:
    return Files(table.sparkSession, table.inputFiles()[0]).exists()


def test_tuning_respects_user_overrides_and_restores_config(spark):
    session = spark.newSession()
    overridden_key, *other_keys = TUNING_SETTINGS
    session.conf.set(overridden_key, "7m")
    original_conf = session.conf.getAll

    with tuned(session):
        assert [session.conf.get(key) for key in TUNING_SETTINGS] == [
            "7m",
            *map(TUNING_SETTINGS.get, other_keys),
        ]
    assert session.conf.getAll == original_conf


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    source_df = materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(
            materialize(source_df.selectExpr("id + 1 AS id"), "step")
        )
        intermediate_dfs.append(
            make_loop_materializer(spark, "loop")(
                intermediate_dfs[-1].selectExpr("id * 2 AS id")
            )
        )
        intermediate_dfs.append(
            materialize_and_clean_up(spark, lambda: intermediate_dfs[-1], "nested")
        )
        return intermediate_dfs[-1]

    assert values(materialize_and_clean_up(spark, compute, "result"), "id") == [2, 4, 6]
    assert is_stored(source_df) and not any(map(is_stored, intermediate_dfs))


def test_failure_deletes_scratch_tables_and_preserves_output(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark):
        output_path = new_scratch_path(spark, "output")
        scratch_df = materialize(spark.range(2), "working")
        scratch_df.write.parquet(output_path)
        raise ZeroDivisionError
    assert values(spark.read.parquet(output_path), "id") == [0, 1] and not is_stored(
        scratch_df
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_failure_waits_for_concurrent_actions_and_unpersists_cache(spark):
    counts = []
    with pytest.raises(ZeroDivisionError), cached(spark.range(5)) as df:
        run_concurrently(spark, lambda: 1 / 0, lambda: counts.append(df.count()))
    assert counts == [5] and not df.is_cached
