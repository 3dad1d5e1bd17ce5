"""Where jobs keep the tables they write.

Jobs that land data (bronze partitions, snapshots, stream checkpoints,
staged arrivals) write under the cluster's shared checkpoint folder, named by
the session setting ``spark.checkpoint.dir``, in a new folder per run.  The
folder is never a machine-local temporary directory: executors on other
hosts must see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, or its warehouse folder if it has none."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/roadpulse/{label}-{uuid.uuid4().hex[:12]}"



def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new run folder and read it back.

    Cuts the lineage of a frame that several later steps read: they scan
    the written table instead of recomputing it, and a lost executor costs
    only the step it was running.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
