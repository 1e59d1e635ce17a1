"""Session settings and shared storage locations.

Jobs that write tables, checkpoint lineage or keep streaming state need a
folder that every executor can reach. The cluster names it in
``spark.checkpoint.dir``; jobs read it from the session and never invent a
machine-local one. ``spark.tidewater.output.dir`` may point written tables
elsewhere; by default they go under the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on: UTC wall clock for zone-less timestamps,
# adaptive execution for runtime re-planning (partition coalescing, skew
# splitting of joins) and a conservative broadcast ceiling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidewater",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Where the session names none, a session inside one process gets a new
    temporary folder; a cluster raises, as its executors would not share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables."""
    explicit = spark.conf.get("spark.tidewater.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/tidewater-tables"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run's output. Jobs never overwrite or delete
    earlier output: each run writes its own folder under the output root."""
    return output_path(spark, *parts, f"run-{new_run_id()}")
