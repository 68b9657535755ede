"""Relational tables over JDBC: parallel range reads with pushed filters, batched writes.

Filters and column selections on the returned DataFrame are pushed into the
database's SQL by Spark's JDBC source; a numeric ``partition_column`` splits
the read into ``num_partitions`` range queries so that no single task reads
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch import schemas
from ratingwatch.sources.store import conform


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              bounds: tuple[int, int] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into range queries.

    Without explicit ``bounds`` they are taken from the database with one
    MIN/MAX query.  The result is conformed to the declared schema when the
    table is one the library knows.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column:
        if bounds is None:
            q = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
            row = spark.read.jdbc(url, q, properties=props).first()
            bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                             upperBound=bounds[1] + 1, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, schemas.schema_of(table)) if table in schemas.TABLES else df


def read_split(spark: SparkSession, url: str, split: str = "train", properties: dict | None = None,
               num_partitions: int = 8) -> DataFrame:
    """The four rating columns of one split; the filter and projection run in the database."""
    df = read_jdbc(spark, url, "ratings", properties, partition_column="userId",
                   num_partitions=num_partitions)
    return df.filter(F.col("data_split") == split).select(*schemas.RATING_COLS)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000,
               num_writers: int | None = None) -> None:
    """Bulk replace (``mode='overwrite'``, keeping the table definition) or append."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    out = df.repartition(num_writers) if num_writers else df
    out.write.jdbc(url, table, mode=mode, properties=props)
