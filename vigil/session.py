"""Session settings and the shared work folder.

Jobs cut lineage and keep streaming state under the folder the cluster names
in ``spark.checkpoint.dir``; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for epoch conversions, AQE to re-plan
# shuffles at runtime and split skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after AQE coalescing; large inputs get
    # many partitions without a hand-tuned spark.sql.shuffle.partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vigil", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the SQL settings that results depend on (time zone) on any session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from the running session; raises when the cluster names none, since a
    machine-local fallback would not survive the loss of an executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(spark.sparkContext.setCheckpointDir(...)) before running jobs "
            "that keep state or cut lineage"
        )
    return path.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vigil/{purpose}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own and read it back.

    Cuts lineage, so that later steps survive lost executors without repeating
    the work before them, and gives the optimizer the table's true size.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the several branches of a plan that read it.

    With a checkpoint folder configured, the rows are written there
    (``checkpoint``): lineage is cut and the data survives the loss of an
    executor.  Without one, the rows are persisted in memory and on disk;
    a lost block is recomputed from lineage.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
