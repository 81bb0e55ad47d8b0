from types import SimpleNamespace

import pytest

from commerce_mart.workspace import get_shared_folder


def session(master: str, checkpoint_dir: str | None):
    """Return a minimal SparkSession stub, so cluster behaviour can be tested locally."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert get_shared_folder(session("yarn", "hdfs:///shared")) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", None))


def test_local_mode_reuses_fallback_dir():
    local_session = session("local[2]", None)
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
