"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowatch.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream with its fixed schema."""
    # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
    return stream_folder(spark, f"{data_dir}/{{{table}.parquet}}", table)


def stream_folder(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files as they arrive in a directory, using the schema of the named input table."""
    return spark.readStream.load(path, file_format, INPUT_SCHEMAS[table], **options)
