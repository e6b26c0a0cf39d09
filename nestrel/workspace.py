"""Where jobs keep intermediate and output data.

Jobs write staged entities, key stores and default table outputs below the
folder named by the session's ``spark.checkpoint.dir``, which on a cluster must
be a shared file system so that any executor (and a restarted driver) sees the
same files. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so staged keys and checkpoints survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="nestrel-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, below :func:`work_root`."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    The rows are kept (memory, spilling to disk) while the checkpoint files are
    written, so ``df`` is not computed a second time for them; afterwards the
    plan starts from the checkpoint, which survives the loss of any executor.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = kept.checkpoint(eager=True)
    kept.unpersist()
    return checkpointed
