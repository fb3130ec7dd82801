"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every trendlake job wants: adaptive execution (coalescing small shuffles,
# splitting skewed partitions, switching to broadcast joins at run time), UTC
# session time so dates of instants do not depend on the machine, and JSON
# documents whose objects repeat a key read with the last value, as common JSON
# parsers do, instead of being rejected as unparsable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "trendlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Have the session read JSON objects that repeat a key by its last value.

    Readers of landed JSON call it, so results do not depend on how the session was made.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running trendlake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-ckpt-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and values
    that depend on the order of rows, such as generated ids, are fixed once written.
    """
    path = run_dir(df.sparkSession, label)
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
