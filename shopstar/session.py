"""Session-level settings the jobs depend on.

Jobs never create a SparkSession; they take the caller's.  Two things are
read from it:

* the shared scratch folder (``spark.checkpoint.dir``) used for checkpoints
  and for tables a job writes.  On a cluster it must be set to a shared
  filesystem; only a ``local`` master may fall back to a fresh temp folder.
* the session time zone, so that "UTC calendar date" means the same thing
  whatever the session is configured to.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a shared folder the executors can reach"
            )
        configured = tempfile.mkdtemp(prefix="shopstar-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's written tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
