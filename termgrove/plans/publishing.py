"""Publishing the search index in versions, with a report of what each version changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.text import base_name
from termgrove.operators.postings import STEMMED, build_index, mark_normalized
from termgrove.plans.common import corpus_listing
from termgrove.session import checkpoint_table, new_work_dir, proven_small
from termgrove.sources.corpus import current_listing, read_documents_lenient
from termgrove.sources.published_index import PublishedIndex
from termgrove.sources.tables import ROW_FILE, ROW_INDEX

DEFAULT_SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per document whose postings differ: terms only in ``new``, only in ``old``, and in both with another count.

    Columns: doc, n_added, n_removed, n_changed.  Both versions are combined before the
    shuffle, so no join meets a frequent term or a very large document in one task.
    """
    none = F.lit(None).cast("bigint")
    both = old.select("term", "doc", F.col("tf").alias("was"), none.alias("now")).unionByName(
        new.select("term", "doc", none.alias("was"), F.col("tf").alias("now")))
    terms = both.groupBy("term", "doc").agg(F.max("was").alias("was"), F.max("now").alias("now"))
    return terms.where(~F.col("was").eqNullSafe(F.col("now"))).groupBy("doc").agg(
        F.count_if(F.col("was").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_removed"),
        F.count_if(F.col("was") != F.col("now")).alias("n_changed"))


def renewed_documents(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Names (column ``renewed``) of the documents made of other files in the listing ``newer`` than in ``older``."""
    files = [current_listing(rows).select(base_name("path").alias("renewed"), ROW_FILE, ROW_INDEX) for rows in (older, newer)]
    seen = files[0].unionByName(files[1]).groupBy("renewed", ROW_FILE, ROW_INDEX).agg(F.count(F.lit(1)).alias("versions"))
    return seen.where(F.col("versions") == 1).select("renewed").distinct()


def publish_index(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE,
                  store: str | None = None) -> DataFrame:
    """Publish the index as it was before ``since``, then that of the whole listing; report the documents that changed.

    The versions stay in ``store`` (by default a fresh folder), see :class:`PublishedIndex`:
    searches use the old one until the new one is complete, and can go back to it.

    The new version takes over the postings of documents whose files are the same, so only
    the others are counted and compared.  If too many changed to broadcast their names, all are.
    """
    published = PublishedIndex(spark, store or new_work_dir(spark, "published_index"))

    def publish(postings: DataFrame) -> DataFrame:
        return spark.read.parquet(published.version_folder(published.publish(postings)))

    listing = corpus_listing(spark, data_dir)
    older = listing.where(F.col("listed_at") < F.lit(since))
    old = publish(build_index(read_documents_lenient(older), STEMMED, normalize=True))
    texts = read_documents_lenient(listing)
    names = checkpoint_table(renewed_documents(older, listing), "renewed-documents")
    if not proven_small(names):
        return changed_documents(old, publish(build_index(texts, STEMMED, normalize=True)))

    def joined(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(names), F.col("doc").eqNullSafe(F.col("renewed")), how)

    renewed = build_index(joined(texts, "left_semi"), STEMMED, normalize=True)
    new = publish(mark_normalized(joined(old, "left_anti").unionByName(renewed)))
    return changed_documents(joined(old, "left_semi"), joined(new, "left_semi"))
