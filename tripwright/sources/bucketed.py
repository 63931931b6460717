"""Read and write Spark bucketed tables by path.

Spark stores bucketing metadata only in its catalog, so the directory is temporarily registered as
an external table while a read or write is planned. Dropping that table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripwright.sources.folders import Folder


def write_bucketed(
    df: DataFrame, folder: Folder, key_columns: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory as Parquet, bucketed and sorted by ``key_columns``."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, *key_columns).sortBy(*key_columns)
        writer.saveAsTable(table_name, "parquet", path=folder.address)


def read_bucketed(
    folder: Folder, schema: StructType, key_columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read bucketed files recursively. Grouping or joining on ``key_columns`` needs no shuffle."""
    location = folder.address.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
            f" CLUSTERED BY ({', '.join(f'`{column}`' for column in key_columns)}) INTO {num_buckets} BUCKETS"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tripwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
