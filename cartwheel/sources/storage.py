"""Cut lineage in the shared checkpoint folder, so that lost executors never force a full recomputation."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there afterwards.

    The folder is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local session
    that names none gets a temporary folder; on a cluster a missing setting is an error.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(spark))
    return df.checkpoint(eager=True)


def deal_for_training(df: DataFrame, least: int = 10_000, most: int = 500_000) -> DataFrame:
    """Write ``df`` once and deal its rows evenly over few partitions, for learners that pass over them hundreds of times.

    Each pass starts a task for every partition, which takes longer than the work on a few rows.  So a partition gets
    ``least`` rows or more while there are fewer of them than cores, and never more than ``most`` rows.
    """
    written = materialize(df)
    rows, cores = written.count(), df.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(cores, -(-rows // least)), -(-rows // most))
    return written.repartition(partitions).sortWithinPartitions(*df.columns)


def shared_folder(spark: SparkSession) -> str:
    """Where intermediate tables and checkpoints go."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local["):
        return tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that all executors share")
