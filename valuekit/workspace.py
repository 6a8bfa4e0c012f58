"""Where jobs write their tables, models and progress records.

Every job run gets its own folder below a shared root, so a run only ever replaces output it made
itself. The root is the session's ``spark.checkpoint.dir``, the shared folder a cluster names for
lineage cuts. A local session without that setting gets a fresh temporary folder; a cluster session
without it is an error, because a machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Names the session's runs: jobs replace the output of an earlier run of that name, and landing resumes it.
RUN_KEY = "spark.valuekit.run"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; a local session without one gets a fresh temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; jobs on a cluster need a shared folder for their output"
            )
        root = tempfile.mkdtemp(prefix="valuekit-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A folder owned by one job run: ``<root>/valuekit/<run_id>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or shared_root(spark)).rstrip("/")
        if root:
            shared_root(spark)
        self.run_id = run_id or spark.conf.get(RUN_KEY, None) or uuid.uuid4().hex
        self.base = f"{self.root}/valuekit/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write_parquet(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run, replacing an earlier one of the same name, and read it back."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
