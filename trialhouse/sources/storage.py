"""Working folders of jobs.

Jobs that write intermediate or published tables need a folder every executor
can reach.  The cluster names one in ``spark.checkpoint.dir``; each run takes
a fresh sub-folder of it, so runs never share or clear each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name a folder all executors share in
    ``spark.checkpoint.dir``; without one this is an error.  A local session
    has a single machine, so there a fresh local folder is set instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def as_written(location: str) -> Column:
    """A file name or path of the ``_metadata`` column as it is in storage; Spark encodes spaces and other characters there."""
    # a plus sign is not encoded, but would be decoded to a space
    return F.url_decode(F.replace(F.col(location), F.lit("+"), F.lit("%2B")))


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame used several times: a reliable checkpoint.

    The rows are written once to the shared checkpoint folder, so later
    actions neither recompute them nor depend on executors that may be lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
