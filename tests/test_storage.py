"""Test that working directories use storage shared across the cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from monthcast.storage import scratch_table, get_shared_root


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_is_rejected(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_session_without_checkpoint_dir(master))


def test_local_session_without_checkpoint_dir_falls_back_to_local_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert Path(get_shared_root(session)).is_dir()
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_table_uses_shared_dir_and_is_removed_on_exit(spark):
    with scratch_table(spark.range(3), "test") as df:
        scratch_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert df.count() == 3 and scratch_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert scratch_dir.parent.exists() and not scratch_dir.exists()
