"""Spark session configuration and checkpointing of intermediate results to shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chargebook.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Planner estimates use compressed sizes and ignore fan-out, so auto-broadcast only on AQE runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Build a session with the project defaults; the master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("chargebook")
    spark = builder.config(map=_STARTUP_CONFIG | (settings or {})).getOrCreate()
    _apply_default_settings(spark, _DEFAULT_RUNTIME_CONFIG)
    return spark


def get_local_mode_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return local mode settings for ``build_session``, tuned for parallelism on small inputs."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.artifact.isolation.enabled": "false",
    }


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the block, without overriding keys already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chargebook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``checkpoint(rows)`` and the aggregate ``metrics``, computed in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get
