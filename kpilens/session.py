"""Session construction and the shared folders jobs write to.

Jobs that persist results (report tables, models, streaming checkpoints) write
below one shared root.  The root comes from the session: ``kpilens.output.dir``
if set, else a ``kpilens`` folder inside ``spark.checkpoint.dir``, which on a
cluster names shared storage.  Only when neither is set (a laptop or a test)
does the root fall back to the context's own checkpoint folder, or a fresh
local folder registered as such.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "kpilens.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "kpilens") -> SparkSession:
    """Session with the settings the library assumes: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session; a fresh local one only when unset on a single machine."""
    sc = spark.sparkContext
    active = sc.getCheckpointDir()
    if active:
        return active
    named = spark.conf.get(CHECKPOINT_CONF, None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="kpilens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, source: str, name: str) -> str:
    """Folder for the persisted output ``name`` of a job over the tables at ``source``.

    The path is stable for a given source, so rerunning a job replaces its
    earlier output instead of adding to it.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        # the configured checkpoint root is stable across sessions; the context's
        # own checkpoint folder gets a fresh subfolder per application
        root = spark.conf.get(CHECKPOINT_CONF, None) or scratch_dir(spark)
        base = os.path.join(root, "kpilens")
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(base, tag, name)
