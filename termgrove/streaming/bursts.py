"""Search bursts: periods in which the same term is searched again and again, kept from a stream.

Bursts of parts of the log can be merged: two belong together when less than the gap lies
between them.  So every micro-batch writes only the bursts of its own rows, and late rows
extend or join earlier bursts when the table is read.  Every ``MERGE_EVERY`` batches all
earlier bursts are merged into one batch's folder, which bounds what a reader has to merge.
A batch overwrites its own folder and reads only earlier ones, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrove.operators.search import analyze_queries
from termgrove.streaming.jobs import run_to_end

MERGE_EVERY = 50
SCHEMA = "term string, started_at timestamp, ended_at timestamp, n_queries bigint"


def merge_bursts(bursts: DataFrame, gap_hours: float) -> DataFrame:
    """Join bursts (term, started_at, ended_at, n_queries) of a term with less than the gap between them."""
    gap = int(gap_hours * 3_600_000_000)
    in_order = Window.partitionBy("term").orderBy("started_at", "ended_at")
    earlier_end = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = earlier_end.isNull() | (F.unix_micros("started_at") - F.unix_micros(earlier_end) >= gap)
    numbered = bursts.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("term", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_queries").alias("n_queries")).drop("burst")


def bursts_of(queries: DataFrame, gap_hours: float) -> DataFrame:
    """Bursts of any length, single rows included, of logged queries (query_id, query, submitted_at)."""
    searched = analyze_queries(queries).select("query_id", "term").join(queries.select("query_id", "submitted_at"), "query_id")
    # Rows in one stretch as long as the gap belong together, so a hot term is counted before the shuffle.
    stretch = F.floor(F.unix_micros("submitted_at") / F.lit(int(gap_hours * 3_600_000_000)))
    counted = searched.groupBy("term", stretch.alias("stretch")).agg(
        F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"), F.count(F.lit(1)).alias("n_queries"))
    return merge_bursts(counted.drop("stretch"), gap_hours)


def _stored(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Stored bursts that are not yet part of a later merged batch."""
    try:
        rows = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], SCHEMA)
        raise
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    merged = rows.where("merged").agg(F.max("batch_id")).first()[0]
    return (rows if merged is None else rows.where(F.col("batch_id") >= merged)).drop("merged", "batch_id")


def stream_bursts(log_stream: DataFrame, table: str, checkpoint: str, gap_hours: float = 24, merge_every: int = MERGE_EVERY) -> None:
    """Keep ``table`` current with the bursts of a stream of logged queries, in any order and however late."""

    def update(batch: DataFrame, number: int) -> None:
        bursts, merge = bursts_of(batch, gap_hours), number % merge_every == merge_every - 1
        if merge:
            bursts = merge_bursts(bursts.unionByName(_stored(batch.sparkSession, table, before=number)), gap_hours)
        bursts.withColumn("merged", F.lit(merge)).write.mode("overwrite").parquet(f"{table}/batch_id={number}")

    run_to_end(log_stream, checkpoint, update, "search_bursts")


def current_bursts(spark: SparkSession, table: str, gap_hours: float = 24, least: int = 2) -> DataFrame:
    """The bursts of at least ``least`` queries in all rows streamed so far: (term, started_at, ended_at, n_queries)."""
    return merge_bursts(_stored(spark, table), gap_hours).where(F.col("n_queries") >= least)
