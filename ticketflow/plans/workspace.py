"""Where jobs write their tables and stream state.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``, so written tables and streaming checkpoints survive
the loss of any executor. Only a local session without that setting gets a
fresh temporary folder of its own; a cluster session without it is an error,
because a machine-local folder is not visible to other nodes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticketflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_tables(outputs: dict[str, DataFrame]) -> None:
    """Write independent DataFrames as Parquet, submitting the jobs concurrently.

    Keys are output paths, which must not exist yet: nothing already there is
    replaced. Each write is its own Spark job; submitting them together lets
    the scheduler fill slots that one job alone leaves idle. Any failed write
    raises once all writes have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not outputs:
        return
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(df.write.parquet, path) for path, df in outputs.items()]
    for f in futures:
        f.result()
