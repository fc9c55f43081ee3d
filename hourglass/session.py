"""Session helpers: scratch locations on shared storage and default settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the folder set on the context first, then the ``spark.checkpoint.dir``
    setting.  Raises when neither is set: jobs never fall back to a folder that
    only one machine can see.
    """
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    conf_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir on the session"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/hourglass/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but as compressed columns, so a later
    step that needs two columns reads two, and a lost executor costs nothing.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it.

    Used where a plan would otherwise be recomputed with non-deterministic
    expressions, or where a long lineage should not be replayed after an
    executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
