"""Test intermediate result storage and the runtime requirements of Spark tasks."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tests.helpers import collect_rows
from threadtrace.concurrency import run_concurrently
from threadtrace.functions import arrow_batches
from threadtrace.queries.catalog import QUERIES
from threadtrace.sources.batch_store import BatchStore
from threadtrace.sources.folders import exists
from threadtrace.sources.workspace import (
    materialize,
    release,
    scratch,
    get_shared_folder,
)


def mock_cluster_session(spark, conf: dict):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc, _jsc=spark._jsc, _jvm=spark._jvm)


def is_stored(df) -> bool:
    return all(exists(df.sparkSession, path) for path in df.inputFiles())


def test_cluster_with_local_file_system_requires_checkpoint_dir(spark):
    configured_session = mock_cluster_session(
        spark, {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(spark, {}))


def test_local_session_falls_back_to_default_file_system(spark):
    local_session = mock_cluster_session(spark, {})
    local_session.sparkContext.master = "local[2]"
    assert (
        get_shared_folder(local_session)
        == f"file:{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}"
    )


def test_scratch_scope_deletes_its_tables_unless_retained(spark):
    existing_df = materialize(spark.range(1))
    with scratch(spark):
        with scratch(spark) as inner_scope:
            (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
            retained_df = inner_scope.keep(temp_df.filter("id > 0"))
            assert inner_scope.keep(existing_df) is existing_df
        assert not is_stored(temp_df) and collect_rows(retained_df) == [(1,)]
    assert not is_stored(retained_df) and is_stored(existing_df)


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    intermediate_df = materialize(spark.range(1))
    release(external_df, intermediate_df)
    assert is_stored(external_df) and not is_stored(intermediate_df)


def test_materialized_table_is_read_from_shared_folder(spark):
    df = materialize(spark.range(3))
    assert sorted(collect_rows(df)) == [(0,), (1,), (2,)]
    shared_folder = get_shared_folder(spark).split(":")[-1].strip("/")
    assert df.inputFiles() and all(shared_folder in path for path in df.inputFiles())


@pytest.mark.parametrize("name", ["participant_communities", "participant_influence"])
def test_iterative_query_retains_only_result_tables(spark, awkward_case, name):
    with scratch(spark) as scope:
        QUERIES[name](spark, awkward_case)
        remaining_paths = [path for path in scope.folders if exists(spark, path)]
    assert 1 <= len(remaining_paths) <= 3


def test_task_functions_deserialize_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [arrow_batches.local_roots, arrow_batches.digest_fragments]
    )
    script = "import pickle, sys; sys.modules['threadtrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )


def test_concurrent_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("case", "17")
    try:
        assert run_concurrently(spark, *[lambda: sc.getLocalProperty("case")] * 2) == [
            "17",
            "17",
        ]
    finally:
        sc.setLocalProperty("case", None)


def test_batch_store_increments_batch_id_and_rejects_duplicate_commit(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for batch_id in range(10):
        assert store.next_batch() == batch_id
        store.commit(batch_id)
    with pytest.raises(Exception, match="already exists"):
        store.commit(9)
