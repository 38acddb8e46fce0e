"""Cutting lineage with reliable checkpoints.

Jobs that number rows across partitions must see the same rows in the same
partitions every time they are read, even if an executor is lost and tasks are
recomputed. A reliable checkpoint in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) gives that guarantee.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it from configuration.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder. Only a
    local-mode session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as Parquet files in the same folder.

    For large tables of few plain columns, which take about half the space this
    way. Spark knows the size of the files, so a small table is broadcast and the
    other side of a join stays where it is. They stay until the folder is cleared.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
