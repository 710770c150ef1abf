"""Jobs over folders of plain files instead of tables.

The same builds, exports, imports and searches as the table jobs, for a corpus
that sits on a file system as text files and for index text other builders wrote
there.  Each takes a root path (any Hadoop file system) and returns a DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.stopwords import EXTENDED_STOP_WORDS
from termgrove.operators import search as S
from termgrove.operators.postings import FILTERED, RAW, STEMMED, Profile, build_index, store_postings
from termgrove.session import broadcast_if_bounded
from termgrove.sources.corpus import read_documents_lenient
from termgrove.sources.files import read_folder_listing, read_index_text, read_lines
from termgrove.sources.index_text import import_index, render_tab_lines, write_lines
from termgrove.sources.stopword_files import read_stop_word_files

log = logging.getLogger(__name__)


def folder_documents(spark: SparkSession, root: str, extensions=("txt",)) -> DataFrame:
    """(path, file_id, doc, text) of every file below ``root``, decoded leniently as UTF-8."""
    return read_documents_lenient(read_folder_listing(spark, root, extensions))


def index_folder(spark: SparkSession, root: str, profile: Profile = STEMMED, extensions=("txt",),
                 by_path: bool = False, normalize: bool = False) -> DataFrame:
    """Postings (term, doc, tf) of the files below ``root``, each read whole.

    Documents are keyed by base name (files sharing one add their counts) or, with
    ``by_path``, by full path.  ``normalize`` gives the searchable form.
    """
    docs = folder_documents(spark, root, extensions)
    if by_path:
        docs = docs.select(F.col("path").alias("doc"), "text")
    return build_index(docs, profile, normalize=normalize)


def stop_words_or_default(spark: SparkSession, path: str, default=EXTENDED_STOP_WORDS) -> DataFrame:
    """(word) of one stop-word file, or of ``default`` when the file is missing or unreadable.

    The file's words replace the default list entirely: a file of blank lines
    gives an empty set, so nothing is removed.
    """
    try:
        words = read_stop_word_files(spark, path).select("word")
        words.limit(1).count()  # a missing or unreadable file fails here, not inside the build
        return words
    except (AnalysisException, Py4JJavaError):
        log.warning("stop-word file %s is missing or unreadable; using the default list", path)
        return spark.createDataFrame([(w,) for w in default], "word string")


def index_folder_custom_stop(spark: SparkSession, root: str, stop_file: str, extensions=("txt",)) -> DataFrame:
    """Sequential-profile postings of the files below ``root`` with ``stop_file`` replacing the stop list.

    Tokens are counted without a stop list and the file's words removed by an
    anti join on ``term``; when the words are proven small they are broadcast and
    Spark applies the join to the tokens before the counting shuffle.
    """
    words = stop_words_or_default(spark, stop_file).select(F.col("word").alias("term")).distinct()
    postings = build_index(folder_documents(spark, root, extensions), replace(FILTERED, stop_words=()))
    return postings.join(broadcast_if_bounded(words), "term", "left_anti")


def index_folder_lines(spark: SparkSession, root: str, profile: Profile = RAW, extensions=None,
                       normalize: bool = False) -> DataFrame:
    """Postings of files read line by line, keyed by base name: the build for files too large to read whole.

    No token spans a line break, so the counts equal those of a whole-file read.
    """
    lines = read_lines(spark, root, extensions)
    return build_index(lines.select("doc", F.col("line").alias("text")), profile, normalize=normalize)


def export_index_folder(postings: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write postings as tab-separated index text, one line per term, hash-partitioned by term."""
    write_lines(render_tab_lines(postings, partitions=partitions), path)


def import_index_folder(spark: SparkSession, root: str) -> DataFrame:
    """Normalized postings (index, term, doc, tf) of all index text below ``root``; ``index`` is each file's folder."""
    return import_index(read_index_text(spark, root))


def search_folder(spark: SparkSession, root: str, queries: DataFrame, k: int = 5, extensions=("txt",),
                  id_col: str = "query_id", query_col: str = "query") -> DataFrame:
    """Top-k ranked search of a table of queries over the files below ``root``.

    The searchable index is built once and stored clustered by term; the phrase
    bonus is tested against the files' own text.
    """
    docs = folder_documents(spark, root, extensions)
    index = store_postings(build_index(docs, STEMMED, normalize=True), "search_index_folder")
    return S.search_top_k(index, docs.select("doc", "text"), queries, k=k, id_col=id_col, query_col=query_col)
