"""Tests for resolving scratch directories and parsing the broadcast threshold."""

from unittest.mock import Mock

import pytest

from millrace.session import (
    CHECKPOINT_DIR_KEY,
    get_broadcast_threshold,
    new_scratch_path,
    get_shared_dir,
)


def fake_cluster_session(conf):
    """Return a mock SparkSession on YARN whose SparkContext has no checkpoint directory yet."""
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_checkpoint_dir():
    spark = fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs://cluster.example/shared/"})
    assert new_scratch_path(spark, "job").startswith(
        "hdfs://cluster.example/shared/job-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster.example/shared/"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(fake_cluster_session({}))


def test_scratch_paths_are_unique(spark):
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize(
    "setting, limit",
    [("10485760b", 10 * 2**20), ("64MB", 2**26), ("-1", -1), ("2g", 2**31)],
)
def test_broadcast_threshold_is_parsed_from_session_conf(setting, limit):
    assert (
        get_broadcast_threshold(
            Mock(conf={"spark.sql.autoBroadcastJoinThreshold": setting})
        )
        == limit
    )
