"""Reading delivered extract lines.

Offices deliver tab-separated extract files with a header.  Nothing is typed
at delivery: dates and weather arrive as text.  Every line keeps ``line_no``,
its position in delivery order, which orders all positional operations later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.parsing import weather_number
from panelcast.spec import COUNTS, WEATHER

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("cd_municipio", T.LongType()),
        T.StructField("cd_unidade", T.LongType()),
        T.StructField("nm_municipio", T.StringType()),
        T.StructField("dt_notificacao", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in COUNTS],
        *[T.StructField(c, T.StringType()) for c in WEATHER],
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("cd_regional", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("ds_observacao", T.StringType()),
    ]
)

# Text layout of extract files: tab separated, header line, ``\N`` for NULL so
# that an empty text stays distinguishable from a missing one.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "encoding": "UTF-8",
    # Names are delivered with stray spaces; keep text exactly as written.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_extract_table(spark: SparkSession, path: str) -> DataFrame:
    """Extract lines stored as Parquet, read with the explicit extract schema."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(path)


def read_manifest_table(spark: SparkSession, path: str) -> DataFrame:
    """Delivery manifest stored as Parquet, read with its explicit schema."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read tab-separated extract files with a header and the explicit schema.

    ``mode=FAILFAST`` makes a malformed line fail the job, and a path that does
    not exist fails at planning time, so a delivery is never half-read silently.
    """
    reader = spark.read.schema(EXTRACT_SCHEMA).options(**TSV_OPTIONS).option("mode", "FAILFAST")
    return reader.csv(paths)


def write_extract_files(df: DataFrame, path: str) -> None:
    """Write extract lines in the delivered text layout (one folder of TSV parts)."""
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line, with the three weather texts parsed to doubles.

    A weather text becomes a number only when, trimmed, it is a plain signed
    decimal; tokens such as ``NULL``/``NA``/empty and decimal commas become NULL.
    Dates stay text.  No line is dropped.
    """
    return lines.withColumns({c: weather_number(F.col(c)) for c in WEATHER})
