"""Stored tables: deliveries and raw topic messages kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.schemas import STORED_DELIVERY


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries table with the fixed stored-delivery columns, in order."""
    df = read_table(spark, folder, "deliveries")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_DELIVERY.fields])
