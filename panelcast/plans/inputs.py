"""Loading the input tables of a jobs folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.extracts import read_extract_table, read_manifest_table, table_path


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_extract_table(spark, table_path(tables_dir, "case_reports"))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_manifest_table(spark, table_path(tables_dir, "deliveries"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
