"""Keyword search over postings, for a whole table of queries at once.

Scoring: ``score = tf_sum + 5 * all_terms + 10 * phrase`` where ``tf_sum`` adds the
document's tf once per query stem (repeats included), ``all_terms`` says the
document holds every distinct stem, and ``phrase`` says the lower-cased literal
phrase occurs in the lower-cased text of some file with that name.

Plan shape, chosen for large query logs and corpora:

1. Queries are reduced to *signatures* (distinct stems with repeat counts, plus
   the phrase).  Equal signatures are scored once, so a popular query that fills a
   third of the log costs the same as one that occurs once.  A signature's id is
   the smallest query id carrying it, so later joins key on one long.
2. The signatures are matched with one document after another, in arrays, so the
   table of all candidates is never written or shuffled.  Steps 3 and 4 serve batches
   too large for that: their terms are joined to the postings and aggregated.
3. For top-k, candidates that cannot reach the k-th best score even with the
   phrase bonus are pruned *before* the phrase test, so only a few candidates per
   signature need their document text.
4. Only the pruned candidates are written.  The bound and the pruned set read the
   same shuffled candidates, which Spark computes once.  The phrase test scans the
   candidate texts once for all phrases of the batch when these are provably few, and
   otherwise joins each text to the lists of phrases it is tested for.
5. Results are fanned back out to every query id with that signature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.stopwords import CORE_STOP_WORDS
from termgrove.functions.text import split_white_space
from termgrove.operators import by_document
from termgrove.operators.phrases import DEFAULT_MAX_PHRASES, numbered_occurrences, phrase_occurrences
from termgrove.operators.postings import stemmed_terms
from termgrove.operators.stats import top_n_per_group
from termgrove.session import broadcast_if_bounded, checkpoint_table, proven_small

ALL_TERMS_BONUS = 5
PHRASE_BONUS = 10

# Phrases that one document text is tested for in one row of the phrase join.
PHRASES_PER_LIST = 1000


# ---------------------------------------------------------------------------
# Query analysis
# ---------------------------------------------------------------------------

def query_signatures(queries: DataFrame, id_col: str = "query_id", text_col: str = "query",
                     stemmer: str = "plural", keep_stop_words_in_phrase: bool = False,
                     stop_words=CORE_STOP_WORDS) -> DataFrame:
    """One row per query with at least one kept word.

    Columns: query_id, terms (sorted array of struct(term, qtf)), n_terms, phrase_text.
    Words are split at runs of white space; a word whose lower-case form is a stop
    word is dropped; the rest are lower-cased and stemmed.  Punctuation stays.
    """
    stop = list(stop_words)
    words = split_white_space(F.coalesce(F.col(text_col), F.lit("")))
    staged = queries.select(F.col(id_col).alias("query_id"), words.alias("words"))
    staged = staged.select(
        "query_id", "words",
        F.filter("words", lambda w: ~F.lower(w).isin(stop)).alias("kept"),
    ).where(F.size("kept") > 0)
    staged = staged.select(
        "query_id", "words", "kept", stemmed_terms("kept", stemmer).alias("stems"))
    phrase_words = "words" if keep_stop_words_in_phrase else "kept"
    distinct = F.array_distinct("stems")
    terms = F.array_sort(F.transform(
        distinct,
        lambda d: F.struct(d.alias("term"),
                           F.size(F.filter("stems", lambda s: s == d)).cast("bigint").alias("qtf")),
    ))
    return staged.select(
        "query_id",
        terms.alias("terms"),
        F.size(distinct).alias("n_terms"),
        F.array_join(F.transform(phrase_words, lambda w: F.lower(w)), " ").alias("phrase_text"),
    )


def analyze_queries(queries: DataFrame, id_col: str = "query_id", text_col: str = "query",
                    stemmer: str = "plural", keep_stop_words_in_phrase: bool = False) -> DataFrame:
    """Query terms: (query_id, term, qtf, n_terms, phrase_text), one row per distinct stem."""
    sigs = query_signatures(queries, id_col, text_col, stemmer, keep_stop_words_in_phrase)
    return sigs.select("query_id", F.inline("terms"), "n_terms", "phrase_text").select(
        "query_id", "term", "qtf", "n_terms", "phrase_text")


def cooccurring_terms(queries: DataFrame, k: int = 5) -> DataFrame:
    """Per query stem, the ``k`` stems most often searched with it: (term, other_term, n_queries, rank).

    Queries with the same set of stems are counted first, so a popular query gives its
    pairs once.  Ties rank by ``other_term``; queries with fewer than two stems add nothing.
    """
    stems = query_signatures(queries).select(F.transform("terms", lambda t: t["term"]).alias("stems"))
    sets = stems.where(F.size("stems") > 1).groupBy("stems").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("n", "stems", F.explode("stems").alias("term"))
             .select("n", "term", F.explode("stems").alias("other_term")).where("term != other_term"))
    counts = pairs.groupBy("term", "other_term").agg(F.sum("n").alias("n_queries"))
    return top_n_per_group(counts, ["term"], [F.col("n_queries").desc(), F.col("other_term").asc()], k)


def signature_groups(sigs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct signatures with an id, and the query-to-signature map.

    Returns ``(groups, members)``: groups has (sig_id, terms, n_terms, phrase_text),
    one row per distinct signature, with ``sig_id`` the smallest query id carrying
    it (exact and deterministic); members has (query_id, sig_id).  The grouping is
    a partial aggregate, so a hot query is combined map-side, and the groups are
    written once because both the term join and the member map read them.  The
    later joins and aggregates then key on one long instead of the signature.
    """
    keyed = sigs.select("query_id", F.struct("terms", "phrase_text").alias("sig"), "n_terms")
    groups = checkpoint_table(
        keyed.groupBy("sig").agg(F.min("query_id").alias("sig_id"), F.first("n_terms").alias("n_terms")),
        "signatures")
    members = keyed.join(groups.select("sig", "sig_id"), "sig").select("query_id", "sig_id")
    return (groups.select("sig_id", F.col("sig.terms").alias("terms"), "n_terms",
                          F.col("sig.phrase_text").alias("phrase_text")), members)


# ---------------------------------------------------------------------------
# Matching and scoring
# ---------------------------------------------------------------------------

def restrict_to_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of ``terms`` only, filtered as early as the plan allows.

    When the distinct query terms are proven small they are broadcast into a left
    semi join on ``term``.  Spark pushes such a join below the projections and the
    counting aggregate of an index built in the same plan, so token occurrences
    of terms no query uses are dropped before the build's shuffle instead of
    being counted and thrown away; a stored index is filtered as it is scanned.
    Past the bound the index is returned whole and the term join does the work.
    """
    if not proven_small(terms):
        return index
    return index.join(F.broadcast(terms), "term", "left_semi")


def match_candidates(index: DataFrame, groups: DataFrame, doc_col: str = "doc") -> DataFrame:
    """OR candidates per signature: (sig_id, doc, tf_sum, matched, all_terms).

    The query terms meet the postings in one equi-join on ``term``; adaptive
    execution broadcasts the query side when its measured size is small and
    otherwise splits skewed (frequent) terms of the sort-merge join.
    """
    qterms = groups.select("sig_id", "n_terms", F.inline("terms"))
    index = restrict_to_terms(index, qterms.select("term").distinct())
    joined = index.select("term", doc_col, "tf").join(qterms, "term")
    agg = joined.groupBy("sig_id", doc_col).agg(
        F.sum(F.col("tf") * F.col("qtf")).cast("bigint").alias("tf_sum"),
        F.count(F.lit(1)).alias("matched"),
        F.first("n_terms").alias("n_terms"),
    )
    return agg.select("sig_id", doc_col, "tf_sum", "matched",
                      (F.col("matched") == F.col("n_terms")).alias("all_terms"))


def prune_for_top_k(cands: DataFrame, k: int, doc_col: str = "doc",
                    all_bonus: int = ALL_TERMS_BONUS, phrase_bonus: int = PHRASE_BONUS,
                    keys: list[str] | None = None) -> DataFrame:
    """Keep only candidates that could still rank in the top k once the phrase bonus is known.

    Without the phrase, a candidate scores ``lb = tf_sum + all_bonus * all_terms``;
    with it, ``lb + phrase_bonus``.  If that upper bound is below the k-th largest
    lower bound of its ranking group (``keys``, by default the signature), k other
    documents beat it whatever the phrase test says, so it is dropped exactly.
    The k-th bound comes from a window with a rank limit, which Spark evaluates as
    a partial top-k before its shuffle.
    """
    if phrase_bonus < 0:
        return cands
    keys = keys or ["sig_id"]
    lb = F.col("tf_sum") + F.lit(all_bonus) * F.col("all_terms").cast("bigint")
    with_lb = cands.withColumn("lb", lb)
    w = Window.partitionBy(*keys).orderBy(F.col("lb").desc())
    kth = (with_lb.select(*keys, "lb").withColumn("rn", F.row_number().over(w))
           .where(F.col("rn") <= k).where(F.col("rn") == k).select(*keys, F.col("lb").alias("kth_lb")))
    kept = with_lb.join(kth, keys, "left").where(
        F.col("kth_lb").isNull() | (F.col("lb") + F.lit(phrase_bonus) >= F.col("kth_lb")))
    return kept.drop("lb", "kth_lb")


def phrase_matches(pairs: DataFrame, texts: DataFrame, doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """Distinct (doc, phrase_text) of ``pairs`` where some text of the document contains the phrase.

    The phrases of a document are gathered in lists of about ``PHRASES_PER_LIST``, so a
    text meets them in one join row, or in several when very many queries rank the
    document.  Texts are lower-cased once, before the join.
    """
    pairs = pairs.select(doc_col, "phrase_text").distinct()
    lists = pairs.groupBy(doc_col).agg(F.ceil(F.count(F.lit(1)) / F.lit(PHRASES_PER_LIST)).alias("lists"))
    grouped = (pairs.join(lists, doc_col)
               .groupBy(doc_col, F.pmod(F.xxhash64("phrase_text"), F.col("lists")).alias("list"))
               .agg(F.collect_list("phrase_text").alias("phrases")).drop("list"))
    lowered = texts.select(doc_col, F.lower(text_col).alias("lowered"))
    tested = lowered.join(grouped, doc_col).select(doc_col, "lowered", F.explode("phrases").alias("phrase_text"))
    return tested.where(F.col("lowered").contains(F.col("phrase_text"))).select(doc_col, "phrase_text").distinct()


def score_candidates(cands: DataFrame, groups: DataFrame, texts: DataFrame | None, doc_col: str = "doc",
                     text_col: str = "text", all_bonus: int = ALL_TERMS_BONUS,
                     phrase_bonus: int = PHRASE_BONUS, max_phrases: int | None = DEFAULT_MAX_PHRASES) -> DataFrame:
    """Add the phrase test and the score: (sig_id, doc, tf_sum, all_terms, phrase, score).

    ``texts`` may hold several rows per doc (files sharing a name, or the lines of
    a file); the phrase counts when any of them contains it.  Up to ``max_phrases``
    distinct phrases are looked for together in one pass over the candidate texts (see
    :mod:`termgrove.operators.phrases`); beyond that :func:`phrase_matches` tests them.
    """
    if texts is None:
        scored = cands.withColumn("phrase", F.lit(False))
    else:
        with_phrase = checkpoint_table(cands.join(groups.select("sig_id", "phrase_text"), "sig_id"), "candidates")
        hits = None
        if max_phrases:
            cand_texts = texts.join(with_phrase.select(doc_col).distinct(), doc_col, "left_semi")
            hits = phrase_occurrences(cand_texts, with_phrase, doc_col, text_col, max_phrases)
        if hits is None:
            hits = phrase_matches(with_phrase, texts, doc_col, text_col)
        scored = with_phrase.join(hits.withColumn("hit", F.lit(True)), [doc_col, "phrase_text"], "left").select(
            "sig_id", doc_col, "tf_sum", "all_terms", F.coalesce(F.col("hit"), F.lit(False)).alias("phrase"))
    return with_score(scored, doc_col, all_bonus, phrase_bonus)


def with_score(scored: DataFrame, doc_col: str, all_bonus: int = ALL_TERMS_BONUS, phrase_bonus: int = PHRASE_BONUS) -> DataFrame:
    score = (F.col("tf_sum") + F.lit(all_bonus) * F.col("all_terms").cast("bigint")
             + F.lit(phrase_bonus) * F.col("phrase").cast("bigint"))
    return scored.select("sig_id", doc_col, "tf_sum", "all_terms", "phrase", score.cast("bigint").alias("score"))


def match_in_one_pass(index: DataFrame, texts: DataFrame | None, groups: DataFrame, doc_col: str = "doc", text_col: str = "text",
                      max_phrases: int | None = DEFAULT_MAX_PHRASES, **kept) -> DataFrame | None:
    """Scored matches without a table of all candidates (see :mod:`termgrove.operators.by_document`).

    Returns None when the batch of queries is too large for it or the phrases need a join.
    """
    if (texts is not None and not max_phrases) or not by_document.fits(groups):
        return None
    phrases = None if texts is None else numbered_occurrences(texts, groups, doc_col, text_col, max_phrases)
    if texts is not None and phrases is None:
        return None
    postings = restrict_to_terms(index, groups.select(F.inline("terms")).select("term").distinct())
    return with_score(by_document.match_documents(postings, phrases, groups, doc_col, all_bonus=ALL_TERMS_BONUS, phrase_bonus=PHRASE_BONUS, **kept), doc_col)


def rank_within(scored: DataFrame, k: int | None, doc_col: str = "doc", key: str | list[str] = "sig_id") -> DataFrame:
    """Add ``rank`` by score descending, then doc ascending, within ``key``; keep ranks 1..k when k is set."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col(doc_col).asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def fan_out(per_signature: DataFrame, members: DataFrame) -> DataFrame:
    """Give every query id the rows of its signature.

    These can be far more than queries and documents, so the narrow member map goes to them.
    """
    return per_signature.join(broadcast_if_bounded(members, by_document.MAX_QUERY_TERMS), "sig_id").drop("sig_id")


# ---------------------------------------------------------------------------
# Entry points
# ---------------------------------------------------------------------------

_HIT_COLUMNS = ["query_id", "doc", "tf_sum", "all_terms", "phrase", "score"]


def search_top_k(index: DataFrame, texts: DataFrame | None, queries: DataFrame, k: int = 5,
                 stemmer: str = "plural", keep_stop_words_in_phrase: bool = False,
                 doc_col: str = "doc", text_col: str = "text", id_col: str = "query_id",
                 query_col: str = "query", max_phrases: int | None = DEFAULT_MAX_PHRASES,
                 facet: Column | None = None) -> DataFrame:
    """Top-k ranked documents per query: (query_id, doc, tf_sum, all_terms, phrase, score, rank).

    With ``facet`` (an expression over the document key, such as its dataset) the
    top k are taken per query *and facet* value, and a ``facet`` column follows
    ``query_id``: one pass of matching and scoring serves every slice.
    """
    sigs = query_signatures(queries, id_col, query_col, stemmer, keep_stop_words_in_phrase)
    groups, members = signature_groups(sigs)
    keys = ["sig_id"] if facet is None else ["sig_id", "facet"]
    scored = match_in_one_pass(index, texts, groups, doc_col, text_col, max_phrases, k=k, facet=facet)
    if scored is None:
        cands = match_candidates(index, groups, doc_col)
        if facet is not None:
            cands = cands.withColumn("facet", facet)
        pruned = prune_for_top_k(cands, k, doc_col, keys=keys)
        scored = score_candidates(pruned, groups, texts, doc_col, text_col, max_phrases=max_phrases)
    if facet is not None:
        scored = scored.withColumn("facet", facet)
    ranked = rank_within(scored, k, doc_col, keys)
    out = fan_out(ranked, members)
    return out.select("query_id", *keys[1:], doc_col, "tf_sum", "all_terms", "phrase", "score",
                      F.col("rank").cast("int").alias("rank"))


def score_documents(index: DataFrame, texts: DataFrame | None, queries: DataFrame,
                    stemmer: str = "plural", doc_col: str = "doc", text_col: str = "text",
                    id_col: str = "query_id", query_col: str = "query") -> DataFrame:
    """Every OR candidate of every query with its score, uncut."""
    sigs = query_signatures(queries, id_col, query_col, stemmer)
    groups, members = signature_groups(sigs)
    scored = match_in_one_pass(index, texts, groups, doc_col, text_col)
    if scored is None:
        scored = score_candidates(match_candidates(index, groups, doc_col), groups, texts, doc_col, text_col)
    return fan_out(scored, members).select("query_id", doc_col, "tf_sum", "all_terms", "phrase", "score")


def match_all(index: DataFrame, queries: DataFrame, stemmer: str = "plural", doc_col: str = "doc",
              id_col: str = "query_id", query_col: str = "query") -> DataFrame:
    """Boolean AND: (query_id, doc) for every document holding all distinct stems of the query."""
    sigs = query_signatures(queries, id_col, query_col, stemmer)
    groups, members = signature_groups(sigs)
    cands = match_in_one_pass(index, None, groups, doc_col, only_all=True)
    if cands is None:
        cands = match_candidates(index, groups, doc_col).where("all_terms")
    cands = cands.select("sig_id", doc_col)
    return fan_out(cands, members).select("query_id", doc_col)


def search_request(index: DataFrame | None, texts: DataFrame | None, query: str, k: int = 5,
                   doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """One typed query: rows for the k best documents and for every document holding all stems.

    Columns: (doc, rank, score, all_terms); rank is null outside the top k.
    """
    if index is None:
        raise ValueError("no index has been built or selected; build or load one before searching")
    spark = index.sparkSession
    queries = spark.createDataFrame([(0, query)], "query_id bigint, query string")
    sigs = query_signatures(queries)
    groups, _ = signature_groups(sigs)
    cands = checkpoint_table(match_candidates(index, groups, doc_col))
    pruned = prune_for_top_k(cands, k, doc_col)
    needed = pruned.unionByName(cands.where("all_terms")).distinct()
    scored = checkpoint_table(score_candidates(needed, groups, texts, doc_col, text_col), "scored")
    # Every task keeps its k best, so the set of matches is never sorted as a whole.
    best = rank_within(scored.orderBy(F.col("score").desc(), F.col(doc_col)).limit(k), k, doc_col)
    ranked = scored.join(F.broadcast(best.select(doc_col, F.col("rank").cast("int"))), doc_col, "left")
    return ranked.where(F.col("rank").isNotNull() | F.col("all_terms")).select(doc_col, "rank", "score", "all_terms")
