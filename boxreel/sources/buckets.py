"""Bucketed Parquet I/O. Identically bucketed tables can be joined and grouped by the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a directory is registered as a table just long
enough to write it or plan its scan. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxreel.filesystem import StoragePath
from boxreel.functions.sql import literal, quoted


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, bucket_key: str, num_buckets: int) -> None:
    """Write ``df`` as bucketed Parquet. Each task writes one sorted file per bucket it has rows for."""
    spark = df.sparkSession
    with _temporary_table(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, bucket_key).sortBy(bucket_key)
        writer.saveAsTable(table_name, "parquet", path=str(StoragePath(spark, path)))


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_key: str,
    num_buckets: int,
) -> DataFrame:
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({quoted(bucket_key)}) SORTED BY ({quoted(bucket_key)}) INTO {num_buckets} BUCKETS
            LOCATION {literal(str(StoragePath(spark, path)))}"""
        )
        return spark.table(table_name)
