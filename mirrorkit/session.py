"""Where jobs keep their durable state.

Targets, staging tables, progress logs and stream checkpoints must live on storage that
every executor and a restarted driver can see. The cluster names that folder in
``spark.checkpoint.dir``; this module reads it and hands out fresh sub-folders.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class SharedFolderMissing(RuntimeError):
    """Raised when the session names no shared folder for durable job state."""


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise SharedFolderMissing(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root.rstrip("/")


def new_run_id() -> str:
    """A short unique id for one run of a job."""
    return uuid.uuid4().hex[:12]


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose)
    return f"{shared_root(spark)}/mirrorkit/{safe}-{new_run_id()}"


def fresh_namespace(spark: SparkSession, purpose: str) -> str:
    """Create a new catalog namespace whose tables are stored under the shared root."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", purpose).lower()
    name = f"mk_{safe}_{new_run_id()}"
    location = f"{shared_root(spark)}/mirrorkit/{name}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
