"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.session import checkpoint_table

# Physical identity of a listing row: which Parquet file and which row in it.  Rows
# that repeat exactly (a re-run listing) are told apart by it without shuffling bytes.
ROW_FILE = "src_file"
ROW_INDEX = "src_row"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_with_row_identity(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet adding (src_file, src_row), the physical identity of each row."""
    return _with_identity(spark.read.parquet(path))


def _with_identity(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias(ROW_FILE), F.col("_metadata.row_index").alias(ROW_INDEX))


def with_row_identity(rows: DataFrame) -> DataFrame:
    """``rows`` with (src_file, src_row); what is not a plain scan of Parquet files is written as such first."""
    try:
        return _with_identity(rows)
    except AnalysisException:
        return _with_identity(checkpoint_table(rows, "identified-rows"))
