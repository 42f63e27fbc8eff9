"""Session-level helpers: where jobs keep checkpoints and scratch tables.

Jobs that must cut lineage or keep streaming checkpoints write under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; only a local session without it (a laptop or a test)
gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Private folders of local sessions started without the setting, by application.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises on a cluster session where the setting is missing: a folder local
    to the driver would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="swipeflow-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder.

    Each call returns a distinct path, so runs never share or clobber state.
    The folder itself is created lazily by whichever writer uses it.
    """
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"
