"""Corpus, document and index statistics.

Per-document figures are array expressions on one row (no shuffle); corpus-wide
distinct counts aggregate (key, term) pairs with map-side partial aggregation,
so a folder or file holding a third of all rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.stemming import fold_plurals
from termgrove.functions.stopwords import CORE_STOP_WORDS, EXTENDED_STOP_WORDS
from termgrove.functions.text import strip_white_space
from termgrove.functions.tokens import tokens
from termgrove.session import checkpoint_table


def _drop_stop(arr: Column, stop_words) -> Column:
    stop = list(stop_words)
    return F.filter(arr, lambda t: ~t.isin(stop))


def default_terms(text) -> Column:
    """Array of default-profile terms of a text: core stop words removed, plurals folded."""
    return F.transform(_drop_stop(tokens(text), CORE_STOP_WORDS), fold_plurals)


def document_stats(docs: DataFrame, stop_words=EXTENDED_STOP_WORDS) -> DataFrame:
    """(path, doc, n_tokens, n_terms, is_empty) per document row."""
    t = tokens("text")
    kept = F.array_distinct(_drop_stop(t, stop_words))
    return docs.select(
        "path", "doc",
        F.size(t).cast("bigint").alias("n_tokens"),
        F.size(kept).cast("bigint").alias("n_terms"),
        (F.size(kept) == 0).alias("is_empty"),
    )


def index_stats(files: DataFrame, stop_words=EXTENDED_STOP_WORDS) -> DataFrame:
    """One row: files found, indexed and empty, distinct kept tokens, and postings.

    ``n_postings`` counts distinct kept tokens per file (files sharing a name count
    separately).  Every file gives its distinct tokens, numbered from 0, or one null
    when it has none; so the rows numbered 0 or null count the files, and only one
    partial count per distinct token is shuffled.
    """
    kept = F.array_distinct(_drop_stop(tokens("text"), stop_words))
    listed = files.select(F.posexplode_outer(kept).alias("pos", "token"))
    per_token = listed.groupBy("token").agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("pos") == 0).alias("first"))
    empty = F.coalesce(F.sum(F.when(F.col("token").isNull(), F.col("files"))), F.lit(0))
    indexed = F.coalesce(F.sum("first"), F.lit(0))
    return per_token.agg(
        (indexed + empty).alias("n_files"), indexed.alias("n_indexed"), empty.alias("n_empty"),
        F.count("token").alias("n_terms"),
        F.coalesce(F.sum(F.when(F.col("token").isNotNull(), F.col("files"))), F.lit(0)).alias("n_postings"))


def line_file_stats(lines: DataFrame, stop_words=EXTENDED_STOP_WORDS) -> DataFrame:
    """Per file read line by line: n_lines, n_blank, n_tokens, n_terms, max_line_chars."""
    per_line = lines.select(
        "path",
        (strip_white_space("line") == "").alias("blank"),
        F.size(tokens("line")).alias("n_tok"),
        F.char_length("line").alias("chars"),
    )
    counts = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.max("chars").cast("int").alias("max_line_chars"),
    )
    terms = (lines.select("path", F.explode(_drop_stop(tokens("line"), stop_words)).alias("t"))
             .distinct().groupBy("path").agg(F.count(F.lit(1)).alias("n_terms")))
    return counts.join(terms, "path", "left").select(
        "path", "n_lines", "n_blank", "n_tokens",
        F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"), "max_line_chars")


def global_row_number(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` = 1-based position in the global order, computed by many tasks.

    The frame is range-sorted and checkpointed (so its partitioning is fixed), row
    counts per partition are collected (one number per partition) and turned into
    offsets; each row's rank is its partition offset plus its position within the
    partition.  Nothing is moved into a single task.
    """
    sorted_df = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sorted_df = checkpoint_table(sorted_df)
    counts = sorted(((r["_pid"], r["count"]) for r in sorted_df.groupBy("_pid").count().collect()))
    offsets, running = {}, 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return sorted_df.drop("_pid", "_mid").withColumn("rank", F.lit(None).cast("int"))
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return sorted_df.withColumn("rank", (offset_map[F.col("_pid")] + in_partition + 1).cast("int")).drop(
        "_pid", "_mid")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (Spark adds a partial group limit before the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int"))


def term_totals(postings: DataFrame) -> DataFrame:
    """(term, cf, df) of a postings table."""
    return postings.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("cf"), F.count(F.lit(1)).cast("bigint").alias("df"))


def top_terms(postings: DataFrame, n: int = 100) -> DataFrame:
    """The n terms with the largest total count (ties: term ascending), ranked from 1."""
    top = term_totals(postings).orderBy(F.col("cf").desc(), F.col("term").asc()).limit(n)
    w = Window.orderBy(F.col("cf").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "cf", "df")


def posting_length_quantiles(postings: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000,
                             by: list[str] | None = None) -> DataFrame:
    """Approximate quantiles of document frequency: ([*by,] q, df_q); rank error <= 1/accuracy.

    With ``by``, a term's frequency and the quantiles are taken within each group.
    """
    by = list(by or [])
    df = postings.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("df"))
    v = F.percentile_approx("df", list(qs), accuracy).alias("v")
    agg = df.groupBy(*by).agg(v) if by else df.agg(v)
    return agg.select(*by, F.posexplode("v").alias("i", "df_q")).select(
        *by, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("df_q").cast("bigint").alias("df_q"))
