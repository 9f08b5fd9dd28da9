"""Reading the raw tables of a data folder.

A data folder holds one dataset per table: Parquet in ``<table>.parquet``, or the
raw exports as they come: text lines in ``<table>.txt`` (reading logs in folders
``day=yyyyMMdd``), and profile records as SequenceFiles in
``profile_records.seq/period=month/snapshot=yyyyMMdd``. Columns are selected by the
callers, so scans read only what a job needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import glob_paths, path_exists

#: Tables that are exported as text, with their columns.
TEXT_TABLES = {"read_logs": "line string, day string", "link_lines": "line string", "libsvm_lines": "line string"}
RAW_TEXT_TABLES = ("read_logs", "link_lines", "libsvm_lines", "profile_records")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table, from its text or SequenceFile export where there is one, else from Parquet."""
    export = f"{data_dir.rstrip('/')}/{name}"
    if name in TEXT_TABLES and path_exists(spark, f"{export}.txt"):
        return spark.read.schema(TEXT_TABLES[name]).text(f"{export}.txt")
    if name == "profile_records" and path_exists(spark, f"{export}.seq"):
        return read_record_folders(spark, f"{export}.seq")
    reader = spark.read
    if name == "profile_records":
        # Partition folders don't tell that a date is text.
        reader = reader.schema("key string, value string, period string, snapshot string")
    return reader.parquet(table_path(data_dir, name))


def spread(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly over all cores, for costly parsing: one task reads each row group, however many lines it has."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, rows.rdd.getNumPartitions()))


def read_record_folders(spark: SparkSession, path: str) -> DataFrame:
    """SequenceFile folders ``period=.../snapshot=...`` as ``key, value, period, snapshot``."""
    folders = glob_paths(spark, f"{path}/period=*/snapshot=*")
    if not folders:
        raise FileNotFoundError(f"{path} has no folders period=.../snapshot=...")
    tables = []
    for folder in folders:
        period, snapshot = (part.split("=", 1)[1] for part in folder.rstrip("/").split("/")[-2:])
        tables.append(read_sequence_file(spark, folder).select(
            "key", "value", F.lit(period).alias("period"), F.lit(snapshot).alias("snapshot")))
    return reduce(DataFrame.unionByName, tables)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder (``value STRING``), blank lines kept."""
    return spark.read.text(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Hadoop SequenceFile of Text/Text pairs as ``key STRING, value STRING``.

    SequenceFiles are only readable through the SparkContext, so this is the one
    place the library touches an RDD; everything after it is a DataFrame.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "key string, value string")
