"""Session helpers: settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution (coalesce small shuffles, split skewed
# join partitions), Arrow transfer for pandas-batched stages, and no web UI. Every task has a core of its own, so its
# matrix products must not start a thread for each core of the machine.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "flowaudit",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the job settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the cluster's checkpoint folder; set ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The configured checkpoint folder, or None when the session has none."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for iterative jobs.

    Uses the session's setting (``spark.checkpoint.dir`` or one set on the context). Only a
    local-mode session without one gets a fresh temporary folder; a cluster session without a
    shared folder is refused, since executors could not read a machine-local one.
    """
    current = checkpoint_dir(spark)
    if current:
        return ensure_checkpoint_dir(spark, current)
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        import tempfile

        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="flowaudit-ckpt-"))
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, in the checkpoint folder that all executors share."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the checkpoint folder: like ``checkpoint()``, but nothing is computed a second time for it."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
