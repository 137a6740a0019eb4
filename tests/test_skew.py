"""A third of all invoices and loads on one broker: results stay exact, AQE splits the hot key."""

import os

import pytest
from pyspark.sql import functions as F

from haulmark.plans import broker, dispatch, golden_sql
from haulmark.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir

HOT = 7


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    """Copy of sf0.01 where every third invoice and load (by id hash) moves to one broker."""
    src = os.path.join(data_dir(), "sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    hot = F.pmod(F.xxhash64(F.col("_id")), F.lit(3)) == 0
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        if name in ("invoice_transactions", "load_postings"):
            key = "invoice_id" if name == "invoice_transactions" else "load_id"
            df = df.withColumn("_id", F.col(key)).withColumn(
                "broker_id", F.when(hot & F.col("broker_id").isNotNull(), F.lit(HOT)).otherwise(F.col("broker_id"))
            ).drop("_id").repartition(8)
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture()
def sort_merge_with_skew_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_broker_holds_a_third(spark, skewed_root):
    inv = read_table(spark, skewed_root, "invoice_transactions")
    share = inv.agg(F.avg((F.col("broker_id") == HOT).cast("double"))).first()[0]
    assert share > 0.3


def test_golden_record_exact_under_skew(spark, skewed_root, sort_merge_with_skew_split):
    assert_same(broker.golden(spark, skewed_root), duck(skewed_root), golden_sql.GOLDEN_RECORD_SQL)


def test_load_scores_exact_and_hot_partition_split(spark, skewed_root, sort_merge_with_skew_split):
    df = dispatch.load_scores(spark, skewed_root)
    assert_same(df, duck(skewed_root), dispatch.LOAD_SCORES_SQL)
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin(skew=true)" in final and "AQEShuffleRead skewed" in final
