"""Folders of plain files: the corpus, dump files and index text as they sit on a file system.

The table jobs take a corpus listing, a table of lines or a table of index text
lines.  The readers here make those same shapes straight from files, so every
operator runs unchanged over a folder tree on any Hadoop file system:

* :func:`list_files` lists files recursively without reading their bytes.
* :func:`read_folder_listing` reads each file whole, as one listing row with its
  bytes, for :func:`termgrove.sources.corpus.current_files` and the builds.
* :func:`read_lines` reads files line by line (splittable, for files too large
  to hold in one row), optionally numbering the lines exactly within each file.

Spark's file sources skip names starting with ``_`` or ``.`` and list no
zero-byte file, so those never appear.  On the local file system a name holding
``:`` can only be read with ``fs.file.impl`` set to
``org.apache.hadoop.fs.RawLocalFileSystem`` (checksum files cannot be named for
it); distributed file systems are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termgrove.functions.text import base_name
from termgrove.sources.tables import ROW_FILE, ROW_INDEX


def _glob(extensions) -> str | None:
    """A file-name glob for the given extensions (without dots); None keeps every file."""
    if not extensions:
        return None
    exts = [e.lstrip(".") for e in extensions]
    return f"*.{exts[0]}" if len(exts) == 1 else "*.{" + ",".join(exts) + "}"


def _reader(spark: SparkSession, fmt: str, extensions, recursive: bool):
    reader = spark.read.format(fmt).option("recursiveFileLookup", str(bool(recursive)).lower())
    glob = _glob(extensions)
    return reader.option("pathGlobFilter", glob) if glob else reader


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system spells it in listings (scheme included, no trailing '/')."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def decoded_file_path() -> Column:
    """The path of the file a row was read from, percent-decoding undone.

    ``_metadata.file_path`` is URL-encoded ('a b.txt' reads 'a%20b.txt') but leaves
    '+' as it is, which ``url_decode`` would turn into a space; it is protected first.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, root: str, extensions=("txt", "xml"), recursive: bool = True) -> DataFrame:
    """(path, rel_path, bytes, mtime) of the files below ``root`` whose names end in one of ``extensions``.

    Only file status is read: the ``content`` column of the binary file source is
    never selected, so no file is opened.  ``rel_path`` is the path below ``root``.
    """
    prefix = qualified(spark, root) + "/"
    files = _reader(spark, "binaryFile", extensions, recursive).load(root)
    return files.select(
        F.col("path"),
        F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path")).alias("rel_path"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("mtime"),
    )


def read_folder_listing(spark: SparkSession, paths, extensions=("txt",), recursive: bool = True) -> DataFrame:
    """A corpus listing of the files below ``paths``, one row per file with its bytes.

    Columns as a listing table plus row identity: file_id, path, modified_at,
    listed_at, length, content, src_file, src_row.  ``file_id`` hashes the path
    and modification time, so a rewritten file is a new version.  Each file is one
    row, so files beyond Spark's binary-file size limit (2 GB) must be read with
    :func:`read_lines` instead.
    """
    files = _reader(spark, "binaryFile", extensions, recursive).load(paths)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path"),
        F.col("modificationTime").alias("modified_at"),
        F.current_timestamp().alias("listed_at"),
        F.col("length"),
        F.col("content"),
        F.col("path").alias(ROW_FILE),
        F.lit(0).cast("bigint").alias(ROW_INDEX),
    )


def read_lines(spark: SparkSession, paths, extensions=None, recursive: bool = True,
               with_line_no: bool = False) -> DataFrame:
    """Every line of the text files below ``paths``: (path, doc, line) or (path, doc, line_no, line).

    ``doc`` is the file's base name.  Lines end at '\\n', '\\r\\n' or '\\r'.  Large
    files are split across tasks.  With ``with_line_no`` the lines are numbered
    from 1 within their file, exactly: each split numbers its own lines in read
    order, and a split's offset is the line count of the earlier splits of the
    same file, taken from a small table with one row per split.  That costs a
    second scan of the files, so builds that need no numbers leave it off; both
    scans must see the same files, as they do for files that are not rewritten
    while the job runs.  A re-run task numbers its split the same way, so the
    numbers survive lost executors.
    """
    raw = _reader(spark, "text", extensions, recursive).load(paths)
    path = decoded_file_path().alias("path")
    if not with_line_no:
        lines = raw.select(path, F.col("value").alias("line"))
        return lines.select("path", base_name("path").alias("doc"), "line")
    # A scan emits each split's lines contiguously and in file order, so within a
    # split the increasing id minus the split's smallest id is the line's position.
    staged = raw.select(
        path,
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    splits = staged.groupBy("path", "split_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "split_start", "first_seq",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = staged.join(offsets, ["path", "split_start"])
    line_no = F.col("before") + F.col("seq") - F.col("first_seq") + F.lit(1)
    return numbered.select("path", base_name("path").alias("doc"), line_no.cast("bigint").alias("line_no"), "line")


def read_index_text(spark: SparkSession, paths, recursive: bool = True) -> DataFrame:
    """(file, line_no, line) of stored index text, the shape :func:`termgrove.sources.index_text.import_index` reads.

    ``file`` is the full path, so each index's folder names it on import.
    """
    lines = read_lines(spark, paths, recursive=recursive, with_line_no=True)
    return lines.select(F.col("path").alias("file"), "line_no", "line")
