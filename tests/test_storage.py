from __future__ import annotations

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from meterline import session, storage
from meterline.storage import Workspace


def make_fake_cluster_session(**settings: str):
    """Return a stub SparkSession with a YARN master and no checkpoint directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    conf = {storage.CHECKPOINT_SETTING: "hdfs:///scratch"}
    assert storage.shared_root(make_fake_cluster_session(**conf)) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_root(make_fake_cluster_session())


def test_discard_deletes_only_paths_inside_workspace(spark, tmp_path):
    workspace = Workspace(spark)
    workspace.create("own")
    workspace.discard([f"{workspace.path}/own"])
    assert not workspace.exists("own")
    for outside_path in (
        str(tmp_path),
        f"{workspace.path}/../other",
        f"{workspace.path}-other",
    ):
        with pytest.raises(ValueError):
            workspace.discard([outside_path])
    assert tmp_path.exists()


def test_recommended_settings_preserve_user_overrides_and_reset_on_exit(spark, setting):
    override_key = "spark.sql.parquet.columnarReaderBatchSize"
    setting(override_key, "99")
    with session.configured(spark):
        assert spark.conf.get(override_key) == "99"
        assert "RocksDB" in spark.conf.get(session.STATE_STORE_SETTING)
    assert spark.conf.get(override_key) == "99"
    assert spark.conf.get(session.STATE_STORE_SETTING, None) is None


def test_settings_persist_until_all_overlapping_contexts_exit(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session.configured(spark))
        with session.configured(spark):
            outer_stack.close()
            assert "RocksDB" in spark.conf.get(session.STATE_STORE_SETTING)
    assert spark.conf.get(session.STATE_STORE_SETTING, None) is None
