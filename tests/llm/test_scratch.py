import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder, create_scratch_folder
from airtally.llm.scratch import save, save_step, save_with_metrics


@pytest.fixture
def shared(spark) -> Folder:
    return create_scratch_folder(spark, "test").parent


def doubled(rows: DataFrame) -> DataFrame:
    saved_df, _ = save_with_metrics(rows, rows=F.count("*"))
    return save(rows).union(saved_df)


def test_nested_steps_keep_only_input_and_final_result(spark, shared):
    input_df = save(spark.range(3))
    num_tables_before = len(shared.children())
    result = save_step(lambda rows: doubled(save_step(doubled, rows)), input_df)
    assert len(shared.children()) == num_tables_before + 1
    assert (input_df.count(), result.count()) == (3, 12)


def test_failed_step_cleans_up_scratch_tables(spark, shared):
    def save_then_fail() -> DataFrame:
        save(spark.range(3))
        raise ValueError("no result")

    tables_before = shared.children()
    with pytest.raises(ValueError, match="no result"):
        save_step(save_then_fail)
    assert shared.children() == tables_before
