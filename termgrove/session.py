"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side that may be broadcast, in rows and in bytes; both are proven by one
# small aggregate over the side before it is marked for broadcast.
BROADCAST_ROWS_CONF = "termgrove.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES_CONF = "termgrove.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A local-mode session (one machine, so any folder is shared) with neither set
    gets a fresh temporary folder; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termgrove-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can read and write"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/termgrove/{job}-{uuid.uuid4().hex[:12]}"


def reducers(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _value_bytes(field) -> Column:
    """Bytes one value of ``field`` takes in a broadcast row (strings and binaries by length)."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") + F.lit(8)
    return F.lit(8)


def proven_small(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when one aggregate proves ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Every task counts its own rows and sums their size (string and binary values by
    their length, other values as eight bytes, plus eight per value of overhead), so
    only one pair of numbers per task is moved.
    """
    spark = df.sparkSession
    rows_limit = broadcast_row_limit(spark) if max_rows is None else max_rows
    bytes_limit = broadcast_byte_limit(spark) if max_bytes is None else max_bytes
    if rows_limit <= 0 or bytes_limit <= 0:
        return False
    size = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0).cast("bigint"))
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return probe["n"] <= rows_limit and (probe["b"] or 0) <= bytes_limit


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when :func:`proven_small` holds for it.

    Otherwise it is returned unchanged and the planner shuffles both sides, with
    adaptive execution splitting skewed partitions.  Meant for narrow key tables.
    """
    return F.broadcast(df) if proven_small(df, max_rows, max_bytes) else df


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query inside as soon as the query ends.

    Otherwise they stay until the driver happens to collect its garbage, so the disk holds
    those of all steps of a job at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path``, compressed well, leaving no shuffle files behind."""
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def checkpoint_table(df: DataFrame, job: str = "checkpoint") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet in the shared folder and reading it back.

    Used where one intermediate result feeds several later steps, so it is computed
    once; the copy survives the loss of executors (never a local checkpoint).
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small table stored as one row group is read by a single task, which then
    tokenises everything alone; a round-robin repartition lets every core work.
    Large inputs already have at least that many partitions and pass unchanged,
    so nothing big is shuffled for this.  Meant for a bare table scan: counting the
    partitions of a plan with a shuffle would run that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
