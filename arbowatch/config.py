"""Where jobs keep what they write: the session's shared folder.

Durable outputs (landed stores, published tables, streaming checkpoints)
live under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  ``arbowatch.store.dir`` may point elsewhere.  A
local session with neither setting gets a fresh temporary folder; a cluster
session without one is an error, because a machine-local folder is not
shared by executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "arbowatch.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Folders created for local sessions that had no shared folder, per application.
_LOCAL_FOLDERS: dict = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions if unset.

    The configured folder is returned, not the per-application subfolder
    Spark creates inside it, so stores outlive one application.
    ``spark.checkpoint.dir`` is fixed once the session starts, so a local
    session without it gets a fresh folder through the context instead.
    """
    sc = spark.sparkContext
    current = (spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
               or _LOCAL_FOLDERS.get(sc.applicationId))
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="arbowatch-checkpoints-")
    sc.setCheckpointDir(folder)
    _LOCAL_FOLDERS[sc.applicationId] = folder
    return folder


def store_dir(spark: SparkSession, name: str) -> str:
    """Folder of the named store under ``arbowatch.store.dir`` or the shared folder."""
    base = spark.conf.get(STORE_CONF, None) or f"{shared_dir(spark).rstrip('/')}/arbowatch"
    return f"{base.rstrip('/')}/{name}"
