"""Where jobs write their layers.

Layers go under the shared folder that the cluster names in
``spark.checkpoint.dir`` unless the caller passes an explicit location, so no
job ever writes to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


class WarehouseNotConfigured(RuntimeError):
    """Raised when no shared folder is known to write layers to."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    The setting comes first: Spark adds a folder of its own for each session,
    while layers, registries and stream progress must outlive the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise WarehouseNotConfigured(
            "set spark.checkpoint.dir to a shared folder, or pass warehouse= to the job"
        )
    return root.rstrip("/")


def job_warehouse(spark: SparkSession, directory: str, job: str, fresh: bool = False) -> str:
    """Folder for one job's layers over one input folder.

    The same job over the same inputs gets the same folder, so a rerun
    replaces its own output. ``fresh`` gives a new folder for every run.
    """
    tag = hashlib.sha1(directory.rstrip("/").encode()).hexdigest()[:12]
    path = f"{shared_root(spark)}/vendora/{job}/{tag}"
    if fresh:
        path += f"/run-{uuid.uuid4().hex[:12]}"
    return path
