"""Search jobs over the current corpus, the dump files or imported index text."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.stopwords import CORE_STOP_WORDS
from termgrove.functions.text import decode_utf8_lenient, parent_folder, split_white_space
from termgrove.operators import asof, pages, passages, similarity
from termgrove.operators import search as S
from termgrove.operators.postings import (
    PORTER, STEMMED, Profile, build_index, is_normalized, store_postings, write_postings,
)
from termgrove.operators.spelling import closest_terms
from termgrove.plans.common import corpus_listing, current_docs, dataset_keyed_docs, dump_lines
from termgrove.session import checkpoint_table, new_work_dir, shuffles_removed, write_table
from termgrove.sources.corpus import keep_rows
from termgrove.sources.index_text import import_index
from termgrove.sources.tables import read_table


def search_index(spark: SparkSession, data_dir: str, docs: DataFrame | None = None,
                 profile: Profile = STEMMED, store: bool = False) -> DataFrame:
    """The searchable (normalized) index of the current corpus.

    A job that reads the index once (one batch of queries, whose candidates are
    checkpointed) builds it inside its own plan: when the query side is small
    it is broadcast into the join, so the postings are never written or
    shuffled for it.  With ``store`` the index is written clustered by term and read back, for
    callers that search one index many times.
    """
    built = build_index(current_docs(spark, data_dir) if docs is None else docs, profile, normalize=True)
    return store_postings(built, f"search_index_{profile.name}") if store else built


def _search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log").select("query_id", "query")


def search_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five documents for every logged query over the normalized default index.

    The results are written as a table and read back.
    """
    docs = current_docs(spark, data_dir)
    index = search_index(spark, data_dir, docs=docs)
    hits = S.search_top_k(index, docs.select("doc", "text"), _search_log(spark, data_dir), k=5)
    out = new_work_dir(spark, "search_top5")
    write_table(hits, out)
    return spark.read.parquet(out)


def save_search_index(spark: SparkSession, data_dir: str, path: str, parts: int = 2) -> None:
    """Write the searchable index of the current corpus to ``path``, in ``parts`` files clustered by term.

    Anything but a positive integer for ``parts`` means 2.
    """
    chosen = parts if type(parts) is int and parts > 0 else 2
    write_postings(search_index(spark, data_dir), path, partitions=chosen)


def load_search_index(spark: SparkSession, path: str) -> DataFrame:
    """The index that :func:`save_search_index` wrote to ``path``, with its normalized mark."""
    try:
        index = spark.read.parquet(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"no saved index at {path}; write one with save_search_index()") from error
    if "term" not in index.columns or not is_normalized(index):
        raise ValueError(f"{path} holds no normalized index; write one with save_search_index()")
    return index


def search_saved_index(spark: SparkSession, data_dir: str, path: str | None = None, parts: int = 2) -> DataFrame:
    """Top five documents for every logged query, answered from a saved index.

    With ``path`` the index saved there is searched as it stands, so documents listed
    since are not found.  Without it, the index is first built and saved in ``parts`` files.
    """
    if path is None:
        path = new_work_dir(spark, "saved_index")
        save_search_index(spark, data_dir, path, parts)
    texts = current_docs(spark, data_dir).select("doc", "text")
    return S.search_top_k(load_search_index(spark, path), texts, _search_log(spark, data_dir), k=5)


def term_cooccurrence_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stems most often searched together with each query stem, to suggest completions."""
    return S.cooccurring_terms(_search_log(spark, data_dir))


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each searched stem that no document holds, the closest indexed term: a 'did you mean' correction.

    Columns: term, suggestion, distance (1 or 2), df of the suggestion, n_queries that search the stem.
    """
    index = search_index(spark, data_dir)
    vocabulary = checkpoint_table(index.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "vocabulary")
    asked = S.analyze_queries(_search_log(spark, data_dir)).groupBy("term").agg(F.count(F.lit(1)).alias("n_queries"))
    unknown = checkpoint_table(asked.join(vocabulary, "term", "left_anti"), "unknown-stems")
    return closest_terms(unknown, vocabulary).join(unknown, "term").select("term", "suggestion", "distance", "df", "n_queries")


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each indexed document the five others most similar in wording, to move on to from a search result."""
    return similarity.related_documents(search_index(spark, data_dir))


def search_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each top-five result matched: the passage of the document that holds most of the query's stems."""
    return passages.search_excerpts(search_top5(spark, data_dir), current_docs(spark, data_dir), _search_log(spark, data_dir))


def search_near(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each logged query of several stems, the files in which all of them stand within ``n`` words."""
    return passages.search_near(current_docs(spark, data_dir), _search_log(spark, data_dir), n)


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five for every logged query, from the corpus as it was listed when the query was submitted."""
    listing = corpus_listing(spark, data_dir)
    periods = checkpoint_table(asof.version_periods(listing), "version-rows")
    texts = keep_rows(listing, periods).select("file_id", decode_utf8_lenient("content").alias("text"))
    return asof.search_as_of(texts, periods, read_table(spark, data_dir, "search_log"))


def stored_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored indexes that can be selected for search, by folder (column ``index``)."""
    return read_table(spark, data_dir, "index_lines").select(parent_folder("file").alias("index")).distinct()


def search_selected_index(spark: SparkSession, data_dir: str, index: str | None = None, query: str | None = None) -> DataFrame:
    """One typed query answered from one stored index alone: its five best documents and all that hold every stem.

    By default the last index by name is selected and the most frequent logged query asked.
    """
    stored = stored_indexes(spark, data_dir)
    chosen = stored.agg(F.max("index")).first()[0] if index is None else index
    if chosen is None or stored.where(F.col("index") == chosen).isEmpty():
        raise ValueError(f"no stored index {chosen!r}; stored_indexes() lists those that can be selected")
    if query is None:
        asked = S.query_signatures(_search_log(spark, data_dir)).groupBy("phrase_text").agg(F.count(F.lit(1)).alias("n"))
        top = asked.orderBy(F.col("n").desc(), "phrase_text").first()
        query = top["phrase_text"] if top else ""
    lines = read_table(spark, data_dir, "index_lines").where(parent_folder("file") == chosen)
    return S.search_request(import_index(lines), current_docs(spark, data_dir).select("doc", "text"), query)


def search_top5_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five documents for every logged query within each dataset folder.

    One corpus slice can be searched without an index of its own: documents are
    keyed by dataset and name, matched and scored once, and ranked per query and
    dataset.  Columns: query_id, dataset, doc, tf_sum, all_terms, phrase, score,
    rank (dataset null for files outside the corpus root).
    """
    keyed = dataset_keyed_docs(current_docs(spark, data_dir))
    index = build_index(keyed, STEMMED, normalize=True)
    hits = S.search_top_k(index, keyed, _search_log(spark, data_dir), k=5,
                          facet=F.substring_index(F.col("doc"), "/", 1))
    return hits.select(
        "query_id", F.nullif(F.col("facet"), F.lit("")).alias("dataset"),
        F.substring(F.col("doc"), F.length("facet") + 2, 1 << 30).alias("doc"),
        "tf_sum", "all_terms", "phrase", "score", "rank")


def search_phrase_keep_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five, with stop words kept in the literal phrase (but not in the stems)."""
    docs = current_docs(spark, data_dir)
    index = search_index(spark, data_dir, docs=docs)
    return S.search_top_k(index, docs.select("doc", "text"), _search_log(spark, data_dir), k=5,
                          keep_stop_words_in_phrase=True)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every OR candidate of every logged query with its score."""
    docs = current_docs(spark, data_dir)
    index = search_index(spark, data_dir, docs=docs)
    return S.score_documents(index, docs.select("doc", "text"), _search_log(spark, data_dir))


def search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean AND over the normalized default index, uncut."""
    index = search_index(spark, data_dir)
    return S.match_all(index, _search_log(spark, data_dir))


def analyze_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query terms of the whole search log."""
    return S.analyze_queries(_search_log(spark, data_dir))


def search_porter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five over an index conflated with full Porter stems."""
    docs = current_docs(spark, data_dir)
    index = search_index(spark, data_dir, docs=docs, profile=PORTER)
    return S.search_top_k(index, docs.select("doc", "text"), _search_log(spark, data_dir), k=5,
                          stemmer="porter")


def search_imported_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five against the stored index text (all index folders added together)."""
    imported = import_index(read_table(spark, data_dir, "index_lines"))
    index = imported.groupBy("term", "doc").agg(F.sum("tf").alias("tf"))
    texts = current_docs(spark, data_dir).select("doc", "text")
    return S.search_top_k(index, texts, _search_log(spark, data_dir), k=5)


def search_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five over the line-read dump files; the phrase is tested line by line."""
    lines = dump_lines(spark, data_dir)
    index = build_index(lines.select("doc", F.col("line").alias("text")), STEMMED, normalize=True)
    return S.search_top_k(index, lines.select("doc", F.col("line").alias("text")),
                          _search_log(spark, data_dir), k=5)


def search_dump_pages(spark: SparkSession, data_dir: str, pages_path: str | None = None) -> DataFrame:
    """Top five pages of the dump files for every logged query, so that readers get an article, not a whole dump.

    Columns: query_id, path, first_line, title, score, rank.  The table of all pages (path,
    first_line, title) is written to ``pages_path``, by default a fresh folder.
    """
    paged = checkpoint_table(pages.page_lines(read_table(spark, data_dir, "dump_lines")), "page-lines")
    pages_path = pages_path or new_work_dir(spark, "dump_pages")
    with shuffles_removed(spark):
        pages.page_titles(paged).write.parquet(pages_path)
    texts = paged.select(pages.page_key().alias("doc"), F.col("line").alias("text"))
    hits = S.search_top_k(build_index(texts, STEMMED, normalize=True), texts, _search_log(spark, data_dir), k=5)
    found = hits.select("query_id", *pages.page_of("doc"), "score", "rank")
    return found.join(spark.read.parquet(pages_path), ["path", "first_line"]).select(
        "query_id", "path", "first_line", "title", "score", "rank")


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged queries with no result and why: blank, stop_words_only or no_match."""
    log = _search_log(spark, data_dir)
    words = split_white_space(F.coalesce(F.col("query"), F.lit("")))
    staged = log.select("query_id", "query", words.alias("words"))
    blank = staged.where(F.size("words") == 0).select("query_id", F.lit("blank").alias("reason"))
    stop = list(CORE_STOP_WORDS)
    only_stop = staged.where((F.size("words") > 0) & F.forall("words", lambda w: F.lower(w).isin(stop))).select(
        "query_id", F.lit("stop_words_only").alias("reason"))
    index = search_index(spark, data_dir)
    sigs = S.query_signatures(log)
    groups, members = S.signature_groups(sigs)
    terms = groups.select("sig_id", F.inline("terms")).select("sig_id", "term")
    known = S.restrict_to_terms(index, terms.select("term").distinct()).select("term").distinct()
    answered = terms.join(known, "term", "left_semi").select("sig_id").distinct()
    no_match = members.join(answered, "sig_id", "left_anti").select("query_id", F.lit("no_match").alias("reason"))
    return blank.unionByName(only_stop).unionByName(no_match)


def zero_result_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of submission: logged queries, those that return nothing, and their share.

    A search-quality trend: the zero-result queries (blank, stop words only or no
    matching document) are flagged on the log by query id and counted per day in
    one partial-then-final aggregate, so a day holding a third of the log is still
    combined map-side.  Columns: day, n_queries, n_zero_result, zero_result_rate.
    """
    log = read_table(spark, data_dir, "search_log").select("query_id", "submitted_at")
    zero = zero_result_queries(spark, data_dir).select("query_id", F.lit(True).alias("zero"))
    flagged = log.join(zero, "query_id", "left")
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / F.lit(86_400_000_000)).cast("int"))
    per_day = flagged.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_queries"), F.count_if(F.col("zero").isNotNull()).alias("n_zero_result"))
    return per_day.select(
        "day", F.col("n_queries").cast("bigint"), F.col("n_zero_result").cast("bigint"),
        (F.col("n_zero_result") / F.col("n_queries")).alias("zero_result_rate"))


def query_term_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query stem: queries using it, total occurrences, and its document frequency."""
    q = S.analyze_queries(_search_log(spark, data_dir))
    per_term = q.groupBy("term").agg(F.count(F.lit(1)).alias("n_queries"), F.sum("qtf").alias("n_occurrences"))
    index = search_index(spark, data_dir)
    df = index.join(per_term.select("term"), "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    return per_term.join(df, "term", "left").select(
        "term", "n_queries", "n_occurrences", F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("df"))


def search_request(spark: SparkSession, data_dir: str, query: str = "cloud computing", path: str | None = None) -> DataFrame:
    """One typed query: its top five documents and every document that holds all its stems.

    With ``path`` the index saved there by :func:`save_search_index` answers, without a rebuild.
    """
    docs = current_docs(spark, data_dir)
    index = load_search_index(spark, path) if path else search_index(spark, data_dir, docs=docs)
    return S.search_request(index, docs.select("doc", "text"), query)
