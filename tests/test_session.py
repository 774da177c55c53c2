from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelfcast import session
from shelfcast.errors import ShelfcastError


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    configured_spark = spark.newSession()
    configured_spark.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    configured_spark.conf.set(session.CHECKPOINT_SETTING, str(tmp_path))
    assert session.materialize(configured_spark.range(3), "numbers").count() == 3
    assert len(list(tmp_path.glob("numbers-*/_SUCCESS"))) == 1


def test_cluster_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShelfcastError, match="all executors share"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(("size", "is_broadcast"), [(5, True), (6, False)])
def test_broadcasts_only_within_row_limit(
    spark, monkeypatch, capsys, size, is_broadcast
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 5)
    configured_spark = spark.newSession()
    configured_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = configured_spark.range(100).join(
        session.broadcast_if_small(configured_spark.range(size)), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == size
