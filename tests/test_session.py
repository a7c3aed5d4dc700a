from types import SimpleNamespace

import pytest

from forecourt import session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def fake_cluster_session(**settings) -> SimpleNamespace:
    """Return a fake cluster session that records the directories passed to setCheckpointDir."""
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=settings, folders=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    spark = fake_cluster_session(**{session.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert session.new_scratch_path(spark, "lake").startswith("hdfs:///shared/lake-")
    assert spark.folders == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(fake_cluster_session())


def test_overlapping_config_overrides_restore_original_value(spark):
    original = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    first_override, second_override = (
        session.setting(spark, SHUFFLE_PARTITIONS_KEY, value)
        for value in ("101", "102")
    )
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "102"
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original


def test_run_concurrently_propagates_exceptions(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
