"""Tests for the storage location of intermediate results and their independence from source data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbside import session
from kerbside.sources.database import Database


@pytest.fixture
def cluster():
    """Return a stub SparkSession for a YARN cluster with an empty configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_cluster_requires_checkpoint_dir_and_database_config(cluster):
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.create_scratch_dir(cluster)
    with pytest.raises(RuntimeError, match="database"):
        Database.from_session(cluster)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    paths = [
        *session.stage_table(spark.range(3)).inputFiles(),
        spark.sparkContext.getCheckpointDir(),
    ]
    assert all(spark.conf.get(session.CHECKPOINT_DIR_KEY) in path for path in paths)


@pytest.mark.parametrize("keep", [session.materialize, session.stage_table])
def test_materialized_result_is_independent_of_source_and_executor_memory(
    spark, tmp_path, keep
):
    source_path = str(tmp_path / "source")
    spark.range(5).write.parquet(source_path)
    shared_dir = Path(session.get_shared_dir(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    materialized_df = keep(spark.read.parquet(source_path))
    spark.range(1).write.parquet(source_path, mode="overwrite")
    # Check only for new files, because Spark may clean up older checkpoints at any time.
    assert (
        materialized_df.count() == 5
        and set(shared_dir.rglob("part-*")) - existing_files
    )


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
