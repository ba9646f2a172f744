"""Where jobs keep intermediate and output tables.

Loads write versioned tables, staged batches and progress ledgers. On a
cluster these must live on storage every executor and a restarted driver can
reach, so the location comes from the session's ``spark.checkpoint.dir``
(the cluster's shared folder). Only a local-mode session, where every
executor runs on one machine, may fall back to a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A session running in local mode (one machine) without the setting gets a
    fresh folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    path = path or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster "
            "(for example an object-store or distributed file system folder)"
        )
    path = tempfile.mkdtemp(prefix="bedwatch-shared-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "bedwatch", f"{prefix}-{uuid.uuid4().hex[:12]}")
