"""Session settings and shared work folders.

Outputs and lineage cuts go to a folder every executor can reach.  The cluster
names it in ``spark.checkpoint.dir``; :func:`shared_dir` reads that setting
from the session and never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle partition counts at run time, splits skewed join partitions, and
# turns a join into a broadcast only once a side has proved small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings on a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for outputs")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_dir(spark, "exports", "run")``."""
    return "/".join([checkpoint_root(spark), "finplan", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()
