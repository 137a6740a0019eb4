"""Spark session defaults and the shared work folder.

Jobs that write (snapshots, the golden-record table, recommendations, models,
streaming checkpoints) put their output under the shared folder the cluster
names in ``spark.checkpoint.dir``; nothing is written to machine-local scratch.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are tuned for: adaptive execution (runtime coalescing,
# broadcast conversion by measured size, skew-join splitting), UTC time and
# no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_settings(shuffle_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for a cluster run whose largest shuffle moves ``shuffle_bytes``.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's working set fits an executor core's memory share at any scale.
    Shuffles are sized by what they move, which for the aggregating jobs here
    is far less than they read; AQE starts from at least two waves of the
    cluster's cores and coalesces small partitions at run time.
    A partition more than 5x the median and above 4x the target is split by
    the skew-join rule.
    """
    by_size = max(1, -(-shuffle_bytes // partition_bytes))
    initial = max(2 * total_cores, by_size)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(
    master: str = "local[*]",
    app_name: str = "haulmark",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when it was set through
    ``SparkContext.setCheckpointDir``. When neither is configured, a session
    that runs in one process (``local[...]``) gets a folder of its own; any
    other master raises, since executors would not share it.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="haulmark-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write need a shared folder"
    )


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    """The stable folder of derived table ``name`` for the raw tables of ``root``."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/haulmark/tables/{digest}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/haulmark/{job}/{uuid.uuid4().hex}"
