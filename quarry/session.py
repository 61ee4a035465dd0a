"""SparkSession construction with the settings every job in this package assumes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session clock (all instants are UTC), ANSI
# semantics (bad casts raise unless try_cast is used), adaptive execution for
# runtime coalescing and skew splitting, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    A cluster names it in ``spark.checkpoint.dir``; that value always wins.  Only
    a local session may run without it: then a fresh scratch folder is created
    and registered, so lineage cuts and stream checkpoints still have a home.
    A cluster session without the setting is refused, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current[len("file:"):] if current.startswith("file:") else current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
    current = sc.getCheckpointDir()
    return current[len("file:"):] if current.startswith("file:") else current


# Layout version of the tables, models and stream checkpoints this package keeps
# under the shared folder; a change of job plans bumps it so that old state is
# never resumed by incompatible code.
LAYOUT_VERSION = "quarry-v3"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for written intermediate tables."""
    return os.path.join(checkpoint_dir(spark), LAYOUT_VERSION, *parts)


def cut_lineage(df):
    """Reliable checkpoint of ``df`` into the shared checkpoint folder.

    Used where one result feeds several later jobs (training sets, staged
    tables): later stages read the written copy, and a lost executor does not
    force a recomputation from the landed inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
