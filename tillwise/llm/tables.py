"""Corpus tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns, since each corpus has its own metadata columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
