"""Check that operators return complete results when lost cached blocks and shuffle outputs are recomputed."""

import numpy as np
import pytest
from postlytics.operators.joins import salted_join
from postlytics.operators.ranking import with_global_rank, with_row_number
from postlytics.sources.tables import create_small_table


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, and return the number of blocks removed."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    block_manager_master = spark_env.blockManager().master()

    def count_cached_blocks():
        return sum(
            status.rddBlocks().size()
            for status in block_manager_master.getStorageStatus()
        )

    initial_count = count_cached_blocks()
    for rdd_id in jsc.getPersistentRDDs().keySet():
        block_manager_master.removeRdd(rdd_id, True)
    return initial_count - count_cached_blocks()


def collect_with_executor_loss(df):
    """Collect half of the partitions, simulate executor loss, then collect the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = range(rdd.getNumPartitions())
    assert len(partitions) > 1
    rows_before_loss = sc.runJob(rdd, list, partitions[::2])
    simulate_executor_loss(df.sparkSession)
    return rows_before_loss + sc.runJob(rdd, list, partitions[1::2])


@pytest.fixture
def skewed(spark, full_shuffles, as_if_huge):
    return (
        spark.range(3_000)
        .repartition(6, "id")
        .selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id")
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, skewed):
    lookup = spark.range(50).toDF("key")
    rows = collect_with_executor_loss(salted_join(skewed, lookup, "key"))
    assert sorted(row.id for row in rows) == list(range(3_000))


def test_global_rank_does_not_drop_or_duplicate_rows(skewed):
    rows = collect_with_executor_loss(with_global_rank(skewed, "key"))
    assert sorted(row.id for row in rows) == list(range(3_000))


def test_row_numbers_are_contiguous_and_stable(skewed):
    numbered_df, row_count = with_row_number(skewed, "number")
    rows = collect_with_executor_loss(numbered_df)
    assert (
        sorted(row.number for row in rows)
        == list(range(row_count))
        == list(range(3_000))
    )
    assert sorted(rows) == sorted(numbered_df.collect())
