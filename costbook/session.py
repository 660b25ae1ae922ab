"""Where jobs keep the tables they write.

Jobs write their stored tables and checkpoints under the shared folder that
the cluster names in ``spark.checkpoint.dir``, so every executor sees them and
a lost executor never takes written state with it. A session without that
setting gets a folder in its warehouse, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when neither is set, a folder in ``spark.sql.warehouse.dir``
    becomes the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/costbook/{name}-{uuid.uuid4().hex[:12]}"
