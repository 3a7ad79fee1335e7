"""Session helpers: building a session, and the shared folders jobs write to.

Jobs that cut lineage or round-trip data through files need a folder every
executor can reach. Both come from ``spark.checkpoint.dir``: on a cluster the
operator points it at shared storage; in a local session with nothing set we
create a private temporary folder, since there every task runs in one JVM.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Parsed log columns are large expressions; inferring constraints from them on
    # joins copies them into many filters and can exhaust the driver while planning.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.driver.memory": "4g",
    # Checkpoint files of frames that are no longer referenced are removed by Spark itself.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create or return the session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``;
    a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, for one job run, inside the shared checkpoint folder
    (``spark.tessera.workDir`` overrides it)."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = (spark.conf.get("spark.tessera.workDir", None)
            or f"{(configured or checkpoint_dir(spark)).rstrip('/')}/tessera-work")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df):
    """Spread rows over the cluster when the scan gives fewer partitions than cores.

    Few, unsplittable inputs (one row group, gzip text) would otherwise parse on
    a handful of tasks. Large inputs already arrive in many splits and pass
    through untouched, so no shuffle is added where it is not needed.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
