"""Corpus listings: one row per listed file version, with the file's bytes.

A listing is dirty: a re-run repeats rows exactly, a path may appear again as a
later version, and rows can arrive late.  The *current* version of a path is the
one with the latest ``modified_at`` (ties: larger ``file_id``), whatever order the
rows were listed in.

The version choice looks only at narrow columns (path, file_id, modified_at and
the row identity).  The rows it finds superseded are then taken out of the scan by
broadcast anti joins, each over a stretch of the source files that holds a bounded
number of them, so the bytes stay where they are read whatever the listing's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.text import base_name, decode_utf8_lenient
from termgrove.session import broadcast_byte_limit, broadcast_row_limit, checkpoint_table, spread
from termgrove.sources.tables import ROW_FILE, ROW_INDEX, read_with_row_identity

CORPUS_ROOT = "/data/corpus"


def read_corpus_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing table (file_id, path, modified_at, listed_at, length, content) with row identity."""
    return read_with_row_identity(spark, path)


def _ensure_row_identity(listing: DataFrame) -> DataFrame:
    if ROW_FILE in listing.columns and ROW_INDEX in listing.columns:
        return listing
    raise ValueError(
        "the listing needs its row identity columns; read it with read_corpus_listing()"
    )


def current_listing(listing: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per path: the current version's metadata (no content).

    Columns: path, file_id, modified_at, listed_at, length, src_file, src_row
    [, n_versions = distinct file_id values seen for the path].
    """
    listing = _ensure_row_identity(listing)
    best = F.max(
        F.struct("modified_at", "file_id", "listed_at", "length", ROW_FILE, ROW_INDEX)
    ).alias("v")
    aggs = [best]
    if with_versions:
        aggs.append(F.count_distinct("file_id").alias("n_versions"))
    out = listing.groupBy("path").agg(*aggs)
    cols = [
        "path",
        F.col("v.file_id").alias("file_id"),
        F.col("v.modified_at").alias("modified_at"),
        F.col("v.listed_at").alias("listed_at"),
        F.col("v.length").alias("length"),
        F.col(f"v.{ROW_FILE}").alias(ROW_FILE),
        F.col(f"v.{ROW_INDEX}").alias(ROW_INDEX),
    ]
    if with_versions:
        cols.append(F.col("n_versions").cast("bigint").alias("n_versions"))
    return out.select(*cols)


def _from_position(file: str, row: int) -> Column:
    """Rows at or after a position; the bare comparison of names lets the scan skip whole files."""
    return (F.col(ROW_FILE) >= file) & ((F.col(ROW_FILE) > file) | (F.col(ROW_INDEX) >= row))


def _before_position(file: str, row: int) -> Column:
    return (F.col(ROW_FILE) <= file) & ((F.col(ROW_FILE) < file) | (F.col(ROW_INDEX) < row))


def _cut_positions(rows: DataFrame, max_rows: int) -> list[tuple[str, int]]:
    """Positions (file, row) that cut ``rows`` into stretches of at most ``max_rows`` rows.

    Rows are counted per run of ``max_rows`` positions within a file, so no single run
    exceeds the bound; a file gives one count, or a few when it is very long.
    """
    start = F.col(ROW_INDEX) - F.col(ROW_INDEX) % F.lit(max_rows)
    runs = rows.groupBy(ROW_FILE, start.alias("start")).agg(F.count(F.lit(1)).alias("n"))
    cuts, held = [], 0
    for run in runs.orderBy(ROW_FILE, "start").collect():
        if held + run["n"] > max_rows:
            cuts.append((run[ROW_FILE], run["start"]))
            held = 0
        held += run["n"]
    return cuts


def current_files(listing: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """The listing restricted to exactly one row (with content) per path: its current version."""
    return keep_rows(listing, current_listing(listing), max_broadcast_rows)


def keep_rows(listing: DataFrame, winners: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """The rows of the listing (with content) whose identity is in ``winners``, without shuffling their bytes."""
    keys = [ROW_FILE, ROW_INDEX]
    return drop_rows(listing, _ensure_row_identity(listing).select(*keys).join(winners.select(*keys), keys, "left_anti"), max_broadcast_rows)


def drop_rows(listing: DataFrame, superseded: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """The rows of a table with row identity less those whose identity is in ``superseded``.

    ``max_broadcast_rows`` bounds the superseded rows that one join broadcasts (by
    default the session's broadcast limits); more of them mean more joins, each over
    its own stretch of the source files.
    """
    listing = _ensure_row_identity(listing)
    spark, keys = listing.sparkSession, [ROW_FILE, ROW_INDEX]
    superseded = checkpoint_table(superseded.select(*keys), "superseded-rows")
    longest = superseded.agg(F.max(F.octet_length(ROW_FILE))).first()[0]
    rows = spread(listing)
    if longest is None:
        return rows
    by_bytes = broadcast_byte_limit(spark) // (longest + 24)
    cuts = _cut_positions(superseded, max(1, min(max_broadcast_rows or broadcast_row_limit(spark), by_bytes)))
    stretches = []
    for start, end in zip([None, *cuts], [*cuts, None]):
        inside = (_from_position(*start) if start else F.lit(True)) & (_before_position(*end) if end else F.lit(True))
        stretches.append(rows.where(inside).join(F.broadcast(superseded.where(inside)), keys, "left_anti"))
    return reduce(DataFrame.unionByName, stretches)


def read_documents_lenient(listing: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Current version of every path as text: (path, file_id, doc, text).

    Bytes decode as UTF-8 with invalid sequences dropped, a leading byte-order mark
    is kept, and unreadable (null) content reads as ''.
    """
    return current_files(listing, max_broadcast_rows).select(
        "path",
        "file_id",
        base_name("path").alias("doc"),
        decode_utf8_lenient("content").alias("text"),
    )


def is_text_file(path_col="path") -> Column:
    """Names ending '.txt' (case-sensitive) that do not start with '.'."""
    name = base_name(path_col)
    return name.endswith(".txt") & ~name.startswith(".")
