"""Cluster sizing settings scale with the input and keep AQE's guards consistent."""

from haulmark.session import cluster_settings


def test_partitions_follow_shuffled_size_with_a_floor_of_two_waves():
    small = cluster_settings(shuffle_bytes=10 << 20, total_cores=64)
    assert small["spark.sql.shuffle.partitions"] == "128"
    big = cluster_settings(shuffle_bytes=100 << 40, total_cores=8000)
    parts = int(big["spark.sql.shuffle.partitions"])
    assert parts == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(parts)


def test_skew_threshold_is_above_the_target_partition_size():
    s = cluster_settings(shuffle_bytes=1 << 40, total_cores=1000)
    target = int(s["spark.sql.adaptive.advisoryPartitionSizeInBytes"])
    assert int(s["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) > target
    assert int(s["spark.sql.files.maxPartitionBytes"]) == target
