"""Scratch storage that outlives executors: the shared folder named by ``spark.checkpoint.dir``."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the cluster checkpoint directory, setting it up if needed.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a directory in the warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing results that are read repeatedly or in a loop."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
