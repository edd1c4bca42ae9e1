"""Session settings and the shared work folder.

Jobs that write tables (exports, checkpoints, streaming state) put them under
the folder that the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting, such as a test run, gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive timestamps are compared in UTC, ANSI
# errors are avoided with try_* functions, and adaptive execution re-plans
# joins and coalesces shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "liftlens", driver_memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings (for tests and single-node runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When the setting is unset on a local master, a fresh temporary folder is
    created and registered; on a cluster an unset setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    path = tempfile.mkdtemp(prefix="liftlens-work-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared work folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_work_dir(spark)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def reliable_checkpoint(df):
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Later reads see exactly the same rows in the same partitions, and the data
    survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder for one job run."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_table(df, name: str):
    """Write ``df`` to the shared work folder and read it from there: each row is computed once."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
