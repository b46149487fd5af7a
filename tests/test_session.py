"""Tests for scratch path generation and restoration of the caller's Spark session config."""

from unittest.mock import Mock

import pytest

from sluiceway.session import CHECKPOINT_DIR, overriding, scratch_path


def _mock_cluster_session(conf):
    context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    return Mock(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = _mock_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    paths = {scratch_path(session, "keys") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/sluiceway/") for path in paths)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(_mock_cluster_session({}), "keys")


def test_overridden_config_is_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sluiceway.hotKeyRows": "3"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(OSError), overriding(spark, overrides):
        raise OSError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
