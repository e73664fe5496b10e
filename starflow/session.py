"""Spark session settings and shared-folder helpers.

Every job in this package is plain DataFrame code, so it runs in any session. The settings
below are the ones the jobs are written for: a UTC session (calendar parts are read as UTC),
ANSI casts (a bad value fails a load instead of turning into NULL) and adaptive execution
(runtime broadcast of small join sides, skewed-partition splitting and partition coalescing).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Wide load projections generate methods past the JVM's JIT size limit (8000 bytes of
    # bytecode), which then run interpreted; above this size Spark splits the stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "starflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``conf`` entries override the recommended ones, e.g. ``spark.sql.shuffle.partitions``
    sized to the cluster, or ``spark.checkpoint.dir`` pointing at a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``); when the session
    names none, the warehouse directory is used, which a cluster also places on shared
    storage. Never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_starflow_checkpoints"
    sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
