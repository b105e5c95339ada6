"""Spark session settings and the shared work area of a job.

Jobs write intermediate and published tables under a *work area*: the shared
folder that the cluster names in ``spark.checkpoint.dir``.  The same folder is
the checkpoint directory used to cut long lineages.  Only when the setting is
absent (a local run, a test) does :func:`work_area` create a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Where a session without a configured checkpoint folder keeps its local work area.
LOCAL_AREA_SETTING = "ledgerlens.localWorkArea"


def build_session(master="local[*]", app_name="ledgerlens", shuffle_partitions=8,
                  extra_conf=None):
    """A session tuned for these jobs: AQE with skew-join splitting, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_area(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; when the session has none, a local
    folder is created and registered (for local runs only).
    """
    sc = spark.sparkContext
    configured = (spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
                  or spark.conf.get(LOCAL_AREA_SETTING, None))
    if not configured and not sc.master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share; "
                         "a local folder would scatter the tables over their disks")
    if not configured:
        # The checkpoint folder is fixed when the context starts, so the local
        # folder is remembered under a setting of this library.
        configured = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set(LOCAL_AREA_SETTING, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work area for one run of ``job``."""
    return f"{work_area(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df, name="materialized"):
    """Materialise ``df`` as a Parquet table in the work area and cut its lineage.

    Used where a plan would otherwise be evaluated twice with a different
    outcome (range boundaries are sampled per evaluation) or where a long
    lineage would be recomputed after an executor loss.  Writing a table
    computes the plan once (``Dataset.checkpoint`` computes it twice unless
    it is also cached) and later reads are columnar and prunable.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
