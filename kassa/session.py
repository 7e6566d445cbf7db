"""Where jobs put the intermediate and published tables they create.

Jobs that must hand a result over to a later reader (written layers,
published streaming results, checkpoints) put it under the shared folder
the cluster names in ``spark.checkpoint.dir``, in a new sub-folder per run.
The setting is read from the session (with the context's checkpoint folder
and the warehouse folder as fallbacks); nothing here invents a local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; without one, the checkpoint
    folder set on the context, and last the session's warehouse folder,
    which is shared storage as well."""
    root = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(f"{CHECKPOINT_DIR} is not set; jobs that write results need a shared folder")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{shared_root(spark)}/kassa/{name}-{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` in its own file system unless it exists."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(folder)
