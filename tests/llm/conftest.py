import re

import pytest
from tokenizers import Tokenizer

from forecourt.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path())


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture
def no_python_workers(spark, monkeypatch):
    """Fail if any DataFrame that the test checkpoints or collects runs a Python UDF on the executors."""
    dataframe_cls = type(spark.range(0))

    def wrap_with_plan_check(action):
        def wrapper(df, *args):
            assert not re.search(
                "EvalPython|InPandas|InArrow",
                df._jdf.queryExecution().sparkPlan().toString(),
            )
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, wrap_with_plan_check(getattr(dataframe_cls, name))
        )


@pytest.fixture
def lost_shuffle_output(spark, monkeypatch):
    """Simulate executor loss by unregistering every second map task's output before each checkpoint's final stage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    dataframe_cls = type(spark.range(0))
    lost_output_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def checkpoint_with_shuffle_loss(df):
        existing_shuffle_ids = get_shuffle_ids()
        # With adaptive query execution, toRdd() runs every stage except the final one.
        df._jdf.queryExecution().toRdd()
        for shuffle_id in get_shuffle_ids() - existing_shuffle_ids:
            n_outputs = tracker.getNumAvailableOutputs(shuffle_id)
            for map_index in range(0, n_outputs, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
            lost_output_counts.append(
                n_outputs - tracker.getNumAvailableOutputs(shuffle_id)
            )
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_shuffle_loss)
    yield
    assert sum(lost_output_counts) > 0
