"""Session-level helpers: where jobs keep durable intermediate data.

Everything a job writes for itself (checkpoints, staged small tables, published
results) lives below the folder named by ``spark.checkpoint.dir``, which on a
cluster is a shared file system every executor can reach. Only a local-mode
session without that setting gets a fresh private folder, because there the
driver is the only machine.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    master is local, a fresh folder is made once per application; on a cluster a
    missing setting is an error rather than a silent fallback to local disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        app = sc.applicationId
        if app in _LOCAL_ROOTS:
            root = _LOCAL_ROOTS[app]
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tripflow-")
            _LOCAL_ROOTS[app] = root
        else:
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root for one intermediate table."""
    return f"{work_root(spark)}/stage/{label}-{run_id()}"


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the work root and read it back.

    Used for aggregates that are small in practice but not bounded by
    construction: once written, the planner sees their real file size and
    broadcasts them only when they fit ``spark.sql.autoBroadcastJoinThreshold``,
    falling back to a shuffled join otherwise. It also cuts lineage, so a lost
    executor does not recompute the upstream scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never local)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
