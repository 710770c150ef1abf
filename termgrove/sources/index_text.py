"""Index text: the exchange format ``term<TAB>doc:count<TAB>doc:count...``.

Writers render postings as lines; the reader parses text written by any builder
(tab- or space-separated items, any order, dirty lines) back into postings.

Names holding white space or ':' cannot be read back from this format, so the
writers leave them out of every line and report them separately.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.parsing import strict_long
from termgrove.functions.stemming import fold_plurals
from termgrove.functions.stopwords import CORE_STOP_WORDS
from termgrove.functions.text import WHITE_SPACE_CLASS, col_of, parent_folder, split_white_space
from termgrove.operators.postings import mark_normalized
from termgrove.session import broadcast_if_bounded

_UNREADABLE_NAME = r"(?U)" + WHITE_SPACE_CLASS + "|:"


def unreadable_name(doc) -> Column:
    """True for names that the text format cannot carry (white space or ':')."""
    return col_of(doc).cast("string").rlike(_UNREADABLE_NAME)


def _item(doc_col: str) -> Column:
    return F.concat(F.col(doc_col).cast("string"), F.lit(":"), F.col("tf").cast("string"))


def split_rejects(postings: DataFrame, doc_col: str = "doc") -> tuple[DataFrame, DataFrame]:
    """(exportable postings, rejected (doc, term) pairs)."""
    bad = unreadable_name(doc_col)
    return postings.where(~bad), postings.where(bad).select(doc_col, "term")


def render_tab_lines(postings: DataFrame, doc_col: str = "doc", partitions: int | None = None) -> DataFrame:
    """One line per term: ``term<TAB>item<TAB>item...`` with items sorted by code point.

    Columns: term, line, n_postings.  Each term is one row, so each term lands in
    exactly one output file.  A term's whole list is gathered by one task; prefer
    :func:`render_capped_lines` for very frequent terms.
    """
    ok, _ = split_rejects(postings, doc_col)
    ok = ok.select("term", _item(doc_col).alias("item"))
    if partitions:
        ok = ok.repartition(partitions, "term")
    lines = ok.groupBy("term").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return lines.select(
        "term",
        F.concat(F.col("term"), F.lit("\t"), F.array_join("items", "\t")).alias("line"),
        F.size("items").cast("bigint").alias("n_postings"),
    )


def _positions_by_file(written: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add ``pos``: the 0-based position of each row within its key, in written order.

    ``written`` must be Parquet written in global (key, ...) order and read back;
    positions come from each file's row index plus the rows of the same key in the
    files before it, so no key is ever gathered into one task.
    """
    meta = written.select("*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    spans = meta.groupBy(*key_cols, "_f").agg(F.count(F.lit(1)).alias("_n"), F.min("_r").alias("_first"))
    from pyspark.sql import Window
    w = Window.partitionBy(*key_cols).orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    spans = broadcast_if_bounded(spans.select(*key_cols, "_f", "_offset", "_first"))
    out = meta.join(spans, [*key_cols, "_f"])
    return out.withColumn("pos", F.col("_offset") + F.col("_r") - F.col("_first")).drop(
        "_f", "_r", "_offset", "_first")


def render_sorted_lines(postings: DataFrame, out_path: str, doc_col: str = "doc",
                        partitions: int | None = None) -> DataFrame:
    """Globally sorted text: ``term<TAB>item item ...`` with items sorted by name.

    Writes range-partitioned text files under ``out_path/text`` whose concatenation
    in part order is sorted by term, and returns (line_no, term, line) where line_no
    is the 1-based position of the term over the whole output, computed from
    per-file row counts rather than a single-task global window.
    """
    spark = postings.sparkSession
    ok, _ = split_rejects(postings, doc_col)
    lines = ok.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct(F.col(doc_col).cast("string").alias("d"), F.col("tf")))).alias("items"))
    lines = lines.select(
        "term",
        F.concat(F.col("term"), F.lit("\t"),
                 F.array_join(F.transform("items", lambda x: F.concat(x["d"], F.lit(":"), x["tf"].cast("string"))),
                              " ")).alias("line"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both outputs come from one grouping and one range shuffle: the ordered lines
    # are kept (memory, spilling to disk) across the two writes.  A lost block is
    # recomputed from the same shuffle, so the partition order does not change.
    ordered = (lines.repartitionByRange(n, "term").sortWithinPartitions("term")
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        ordered.write.mode("overwrite").parquet(out_path + "/sorted")
        ordered.select("line").write.mode("overwrite").text(out_path + "/text")
    finally:
        ordered.unpersist()
    written = spark.read.parquet(out_path + "/sorted")
    numbered = _positions_by_file(written.withColumn("_all", F.lit(0)), ["_all"])
    return numbered.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "term", "line")


def render_capped_lines(postings: DataFrame, work_path: str, max_items: int = 1000,
                        doc_col: str = "doc", partitions: int | None = None) -> DataFrame:
    """Split each term's sorted items into chunks of at most ``max_items`` lines.

    Columns: term, chunk (from 1), line.  Items are first written in global (term,
    item) order; each item's position within its term comes from per-file counts,
    so even a term holding a third of all postings is chunked by many tasks, and
    no group gathers more than ``max_items`` items.
    """
    spark = postings.sparkSession
    ok, _ = split_rejects(postings, doc_col)
    items = ok.select("term", _item(doc_col).alias("item"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (items.repartitionByRange(n, "term", "item").sortWithinPartitions("term", "item")
     .write.mode("overwrite").parquet(work_path + "/items"))
    written = spark.read.parquet(work_path + "/items")
    pos = _positions_by_file(written, ["term"])
    chunked = pos.withColumn("chunk", (F.floor(F.col("pos") / max_items) + 1).cast("int"))
    lines = chunked.groupBy("term", "chunk").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return lines.select("term", "chunk",
                        F.concat(F.col("term"), F.lit("\t"), F.array_join("items", "\t")).alias("line"))


def write_lines(lines: DataFrame, path: str, partitions: int | None = None, *keys: str) -> None:
    """Write the ``line`` column as text; with ``partitions``, hash-partition by ``keys`` (the term) first."""
    df = lines.repartition(partitions, *(keys or ["term"])) if partitions else lines
    df.select("line").write.mode("overwrite").text(path)


# ---------------------------------------------------------------------------
# Reading index text back
# ---------------------------------------------------------------------------

def _parsed(lines: DataFrame, file_col: str, line_col: str) -> DataFrame:
    pieces = split_white_space(F.col(line_col))
    return lines.select(F.col(file_col).alias("file"), "line_no", pieces.alias("pieces"))


def import_index(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                 stop_words=CORE_STOP_WORDS) -> DataFrame:
    """Postings (index, term, doc, tf) from stored index text of any builder, normalized once.

    ``index`` is the file's folder.  The first piece of a line is the term:
    lower-cased, dropped when a stop word, else plural-folded.  Each later piece
    splits at its first ':' into doc and count; pieces without ':' or with a count
    that is not a signed 64-bit integer are skipped; zero and negative counts stay.
    Within a line a repeated doc keeps its last valid count; across lines and files
    of one index counts add.  The result is marked normalized.
    """
    p = _parsed(lines, file_col, line_col).where(F.size("pieces") > 0)
    term0 = F.lower(F.get(F.col("pieces"), 0))
    p = p.where(~term0.isin(list(stop_words))).select(
        parent_folder("file").alias("index"),
        fold_plurals(term0).alias("term"),
        F.slice("pieces", 2, 1 << 30).alias("raw_items"),
    )
    items = F.transform(
        "raw_items",
        lambda it, i: F.struct(
            F.substring_index(it, ":", 1).alias("doc"),
            i.alias("pos"),
            strict_long(_count_part(it)).alias("tf"),
            it.contains(":").alias("has_colon"),
        ),
    )
    # Valid items sorted by (doc, position); the last of each run of one doc is the
    # line's last valid count for it.  ``valid`` is a column of its own, so the
    # neighbour test reads it by index instead of recomputing the sorted array.
    valid = F.array_sort(F.filter(items, lambda x: x["has_colon"] & x["tf"].isNotNull()))
    p = p.select("index", "term", valid.alias("valid"))
    v = F.col("valid")
    last_per_doc = F.filter(v, lambda x, i: (i + 1 == F.size(v)) | (F.get(v, i + 1)["doc"] != x["doc"]))
    exploded = p.select("index", "term", F.inline(last_per_doc)).select("index", "term", "doc", "tf")
    out = (exploded.groupBy("index", "term", "doc").agg(F.sum("tf").alias("tf"))
           .select("index", "term", "doc", "tf"))
    return mark_normalized(out)


def _count_part(item: Column) -> Column:
    """The text after an item's first ':' ('' when it has none)."""
    return item.substr(F.instr(item, ":") + 1, F.lit(1 << 30))


def bad_index_items(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                    stop_words=CORE_STOP_WORDS) -> DataFrame:
    """Every line or item that import skips or accepts with a suspicious count.

    Columns: file, line_no, pos, item, reason; reasons are empty_line, stop_term
    (pos 0), no_colon, bad_count and non_positive (pos >= 1).
    """
    p = _parsed(lines, file_col, line_col)
    empty = p.where(F.size("pieces") == 0).select(
        "file", "line_no", F.lit(0).alias("pos"), F.lit("").alias("item"), F.lit("empty_line").alias("reason"))
    has = p.where(F.size("pieces") > 0)
    first = F.get(F.col("pieces"), 0)
    is_stop = F.lower(first).isin(list(stop_words))
    stop = has.where(is_stop).select(
        "file", "line_no", F.lit(0).alias("pos"), first.alias("item"), F.lit("stop_term").alias("reason"))
    rest = has.where(~is_stop).select("file", "line_no", F.posexplode(F.slice("pieces", 2, 1 << 30)).alias("p", "item"))
    count = strict_long(_count_part(F.col("item")))
    reason = (F.when(~F.col("item").contains(":"), F.lit("no_colon"))
              .when(count.isNull(), F.lit("bad_count"))
              .when(count <= 0, F.lit("non_positive")))
    items = rest.select("file", "line_no", (F.col("p") + 1).alias("pos"), "item", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    return empty.unionByName(stop).unionByName(items).select(
        "file", "line_no", F.col("pos").cast("int").alias("pos"), "item", "reason")
