"""Run-wide settings: the load time (``as_of``), the shared scratch folder, sizes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed check time used by the named reports in ``strata.plans.reports`` so that
# repeated runs, and their SQL cross-checks, see the same clock.  Load jobs take
# the wall-clock time of the run instead.
REPORT_AS_OF = "2026-01-01 00:00:00"

# A lookup side is broadcast only when it provably holds at most this many rows and
# bytes; beyond them the join shuffles both sides (with the big side's hot keys salted).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20

# Rows that a task sorts or groups at a time, where the number of tasks follows the data.
TASK_ROWS = 1_000_000

AsOf = str | dt.datetime | dt.date | None


def now_as_of() -> dt.datetime:
    """Wall-clock time truncated to the second: one load time per run."""
    return dt.datetime.now().replace(microsecond=0)


def as_of_literal(as_of: AsOf) -> Column:
    """The run time as a ``TIMESTAMP_NTZ`` literal (a date counts as its midnight)."""
    if as_of is None:
        as_of = now_as_of()
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already
    set on the context).  Only a local-mode session without one gets a folder
    below ``spark.sql.warehouse.dir``, since there every task runs on the same
    machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet below the shared checkpoint folder.

    For large tables: the files take a small part of a checkpoint's space, and later
    steps read only the columns that they use.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(rows: int) -> int:
    """How many tasks share ``rows`` rows, so that none holds much more than ``TASK_ROWS``."""
    return max(1, -(-rows // TASK_ROWS))


def target_partitions(spark: SparkSession) -> int:
    """Partition count for explicit range partitioning: the shuffle setting."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
