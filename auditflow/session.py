"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs. They are runtime settings, so they can be
# applied to a session someone else built.
JOB_CONF = {
    # A JSON object with a repeated key keeps the last value instead of
    # failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # JSON keys that differ only in case are different keys, also where the
    # structures of list elements are merged.
    "spark.sql.caseSensitive": "true",
    # Days, hours and windows are UTC calendar units.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # ones (one project may own a large share of all messages).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Two-week audit spans are sparse in windows; keep state small.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``JOB_CONF`` to ``spark``."""
    for key, value in JOB_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            # The provider of an existing checkpoint cannot change; only set
            # it when the session has no choice of its own yet.
            if spark.conf.get(key, None):
                continue
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "auditflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session configured for the jobs.

    ``master`` is left to the launcher when ``None``; ``shuffle_partitions``
    should be sized so that one shuffle partition stays well inside executor
    memory at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return apply_job_conf(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from the context's checkpoint directory, else from the
    ``spark.checkpoint.dir`` setting. Only a local-mode session with neither
    gets a fresh scratch folder of its own; on a cluster a folder on one
    machine is invisible to the executors, so the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found and sc.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="auditflow-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/auditflow/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a new folder under the shared
    folder and return it read back.

    This cuts the lineage after one computation (a reliable ``checkpoint``
    of an uncached plan computes it twice: once to count, once to save),
    and the written table survives lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
