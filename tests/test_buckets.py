"""Tables stored in buckets."""

import glob

from haulmark.sources.buckets import BucketStore


def test_a_bucket_is_written_by_several_tasks(spark, tmp_path):
    store = BucketStore(str(tmp_path), buckets=1)
    store.update(spark, "test", 0, lambda change: change.create("numbers", "id", spark.range(0, 100, 1, 4)))
    assert len(glob.glob(f"{tmp_path}/data/*/bucket=0/*.parquet")) == 4
    assert store.read(spark, "numbers").count() == 100
