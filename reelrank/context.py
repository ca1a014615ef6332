"""Session-level helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder that the cluster names for checkpoints.

    The folder comes from the ``spark.checkpoint.dir`` setting (or a checkpoint
    directory already set on the SparkContext).  Only a local-mode session with
    neither may fall back to a fresh temporary folder, which is then registered
    so that ``DataFrame.checkpoint()`` uses it too.  On a cluster the setting is
    required, because a machine-local folder is not visible to every executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        path = tempfile.mkdtemp(prefix="reelrank-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, key: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``key`` the folder is stable for the same job and key (so streaming
    jobs can resume); without it every call gets a new folder.
    """
    suffix = key if key is not None else uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/{name}-{suffix}"


def stable_key(*parts: str) -> str:
    """A short, stable folder key derived from strings such as input paths."""
    import hashlib

    digest = hashlib.sha1("\x1f".join(p if "://" in p or "/" not in p else os.path.abspath(p) for p in parts).encode())
    return digest.hexdigest()[:16]
