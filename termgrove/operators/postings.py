"""Postings: the central table ``(term, doc, tf)`` and the operators that make and reshape it.

A build is tokenise -> drop stop words -> stem -> count per (term, doc): one
``explode`` inside whole-stage codegen and one hash aggregate with a map-side
partial sum, so a single shuffle of already-combined counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.stemming import fold_plurals, porter_stem_udf, porter_stem_vocab_udf, stem_column
from termgrove.functions.stopwords import CORE_STOP_WORDS, EXTENDED_STOP_WORDS, stop_list
from termgrove.functions.text import col_of
from termgrove.functions.tokens import tokens
from termgrove.session import new_work_dir, write_table

NORMALIZED_KEY = "termgrove.normalized"


@dataclass(frozen=True)
class Profile:
    """How text becomes terms: tokenizer, stop list (tested before stemming) and stemmer."""

    name: str
    tokenizer: str = "unicode"
    stop_words: tuple[str, ...] = CORE_STOP_WORDS
    stemmer: str = "plural"

    def with_stop_words(self, words) -> "Profile":
        return replace(self, stop_words=stop_list(words))


# The plain MapReduce-style profile: ASCII words, everything kept, no stemming.
RAW = Profile("raw", tokenizer="ascii", stop_words=(), stemmer="none")
# The default profile: Unicode words, core stop list, plural folding.
STEMMED = Profile("stemmed", tokenizer="unicode", stop_words=CORE_STOP_WORDS, stemmer="plural")
# The sequential profile: Unicode words, extended stop list, no stemming.
FILTERED = Profile("filtered", tokenizer="unicode", stop_words=EXTENDED_STOP_WORDS, stemmer="none")
# The default profile with full Porter stemming.
PORTER = Profile("porter", tokenizer="unicode", stop_words=CORE_STOP_WORDS, stemmer="porter")

PROFILES = {p.name: p for p in (RAW, STEMMED, FILTERED, PORTER)}


def token_stream(docs: DataFrame, doc_cols, text_col: str = "text", tokenizer: str = "unicode",
                 with_position: bool = False) -> DataFrame:
    """One row per token occurrence: (*doc_cols, [pos,] token); pos is 1-based."""
    doc_cols = [doc_cols] if isinstance(doc_cols, str) else list(doc_cols)
    arr = tokens(text_col, tokenizer)
    if with_position:
        out = docs.select(*doc_cols, F.posexplode(arr).alias("pos", "token"))
        return out.withColumn("pos", (F.col("pos") + 1).cast("bigint"))
    return docs.select(*doc_cols, F.explode(arr).alias("token"))


def _not_in(col: Column, words) -> Column:
    return ~col.isin(list(words)) if words else F.lit(True)


def build_index(docs: DataFrame, profile: Profile = STEMMED, doc_col: str = "doc",
                text_col: str = "text", normalize: bool = False) -> DataFrame:
    """Postings ``(term, doc, tf)`` of ``docs`` under ``profile``.

    Documents sharing a ``doc`` value add their counts.  With ``normalize=True`` the
    searchable form is produced in the same aggregation (see :func:`normalize_index`)
    and the result is marked as normalized.
    """
    t = token_stream(docs, [doc_col], text_col, profile.tokenizer)
    t = t.where(_not_in(F.col("token"), profile.stop_words))
    if profile.stemmer == "porter":
        return _porter_build(t, doc_col, normalize)
    term = stem_column("token", profile.stemmer)
    t = t.select(doc_col, term.alias("term"))
    if normalize:
        t = t.where(_not_in(F.col("term"), CORE_STOP_WORDS)).select(doc_col, fold_plurals("term").alias("term"))
    postings = t.groupBy("term", doc_col).agg(F.count(F.lit(1)).alias("tf")).select("term", doc_col, "tf")
    return mark_normalized(postings) if normalize else postings


def _porter_build(tokens_df: DataFrame, doc_col: str, normalize: bool) -> DataFrame:
    """Porter postings from kept tokens, stemming the distinct vocabulary once.

    Tokens are counted per (token, doc), the distinct tokens are mapped to their
    stems by the Arrow-batched stemmer, and the counts are re-keyed by one join
    and one sum.  For the searchable form the map goes on to the normalized term
    in the same pass: a first stem that is a core stop word is dropped, any other
    is stemmed again, exactly as normalizing the built index would do.
    """
    counted = tokens_df.groupBy("token", doc_col).agg(F.count(F.lit(1)).alias("tf"))
    vocab = counted.select("token").distinct().withColumn("stem", porter_stem_vocab_udf(F.col("token")))
    if normalize:
        vocab = vocab.where(_not_in(F.col("stem"), CORE_STOP_WORDS)).withColumn(
            "stem", porter_stem_vocab_udf(F.col("stem")))
    joined = counted.join(vocab, "token")
    postings = (joined.groupBy(F.col("stem").alias("term"), doc_col)
                .agg(F.sum("tf").alias("tf")).select("term", doc_col, "tf"))
    return mark_normalized(postings) if normalize else postings


def mark_normalized(postings: DataFrame) -> DataFrame:
    """Record on the ``term`` column that the postings are in searchable form."""
    cols = [F.col("term").alias("term", metadata={NORMALIZED_KEY: True}) if c == "term" else F.col(c)
            for c in postings.columns]
    return postings.select(*cols)


def is_normalized(postings: DataFrame) -> bool:
    return bool(postings.schema["term"].metadata.get(NORMALIZED_KEY, False))


def normalize_index(postings: DataFrame, stemmer: str = "plural", doc_col: str = "doc",
                    stop_words=CORE_STOP_WORDS) -> DataFrame:
    """Searchable form of any index, applied exactly once.

    Lower-case each term, drop it when it is a core stop word, stem it, and add
    counts that meet.  Already-normalized postings are returned unchanged, because
    a second pass would drop terms stemmed onto a stop word ('others' -> 'other').
    """
    if is_normalized(postings):
        return postings
    lowered = postings.select(F.lower("term").alias("term"), doc_col, "tf").where(
        _not_in(F.col("term"), stop_words))
    if stemmer == "porter":
        return mark_normalized(_conflate(lowered, doc_col, "porter"))
    out = lowered.select(stem_column("term", stemmer).alias("term"), doc_col, "tf")
    return mark_normalized(merge_postings(out, doc_col=doc_col))


def _conflate(postings: DataFrame, doc_col: str, stemmer: str) -> DataFrame:
    """Re-key postings through a stemmer applied once per distinct term, adding counts that meet.

    The stemmer runs over the distinct vocabulary (far smaller than the postings),
    and the vocabulary map is joined back on ``term``.
    """
    vocab = postings.select("term").distinct()
    mapping = vocab.select("term", stem_column("term", stemmer).alias("stem"))
    joined = postings.join(mapping, "term")
    return (joined.groupBy(F.col("stem").alias("term"), doc_col)
            .agg(F.sum("tf").alias("tf")).select("term", doc_col, "tf"))


def conflate_porter(postings: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Re-key an index by full Porter stems, adding counts of terms that meet."""
    return _conflate(postings, doc_col, "porter")


def merge_postings(*postings: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add the counts of any number of postings tables per (term, doc)."""
    if not postings:
        raise ValueError("merge_postings needs at least one postings table")
    union = postings[0].select("term", doc_col, F.col("tf").cast("bigint").alias("tf"))
    for p in postings[1:]:
        union = union.unionByName(p.select("term", doc_col, F.col("tf").cast("bigint").alias("tf")))
    return union.groupBy("term", doc_col).agg(F.sum("tf").alias("tf")).select("term", doc_col, "tf")


def posting_lists(postings: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per term: postings array of (doc, tf) sorted by doc, df and cf.

    A frequent term's whole list is one row, gathered by one task; use the capped
    text export for exchange of very frequent terms.
    """
    return postings.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct(F.col(doc_col).alias(doc_col), F.col("tf")))).alias("postings"),
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").alias("cf"),
    )


def write_postings(postings: DataFrame, path: str, doc_col: str = "doc", partitions: int | None = None) -> None:
    """Write postings as Parquet clustered by term.

    Range partitioning on (term, doc) spreads a frequent term over several files,
    and sorting within files lets a term filter skip row groups.
    """
    n = partitions or int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_table(postings.repartitionByRange(n, "term", doc_col).sortWithinPartitions("term", doc_col), path)


def store_postings(postings: DataFrame, job: str, doc_col: str = "doc") -> DataFrame:
    """Write postings clustered by term to a fresh folder in the shared work area and read them back.

    The normalized mark survives the round trip.
    """
    spark = postings.sparkSession
    path = new_work_dir(spark, job)
    write_postings(postings, path, doc_col=doc_col)
    stored = spark.read.parquet(path)
    return mark_normalized(stored) if is_normalized(postings) else stored


def stemmed_terms(words, stemmer: str = "plural") -> Column:
    """Stem every element of an array column of words (lower-cased first)."""
    lowered = F.transform(col_of(words), lambda w: F.lower(w))
    if stemmer == "plural":
        return F.transform(lowered, fold_plurals)
    if stemmer == "none":
        return lowered
    if stemmer == "porter":
        from termgrove.functions.stemming import porter_stem_array_udf
        return porter_stem_array_udf(lowered)
    raise ValueError(f"unknown stemmer {stemmer!r}")


__all__ = [
    "Profile", "RAW", "STEMMED", "FILTERED", "PORTER", "PROFILES", "token_stream", "build_index",
    "normalize_index", "mark_normalized", "is_normalized", "conflate_porter",
    "merge_postings", "posting_lists", "write_postings", "stemmed_terms", "porter_stem_udf",
]
