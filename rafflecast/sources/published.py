"""Publish a result as a typed table, replacing any earlier version in one step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rafflecast.session import output_path


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_table(df: DataFrame, table: str, schema: StructType, path: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Create or replace ``table`` with the rows of ``df`` under ``schema``.

    Every version gets a folder of its own under ``path`` (by default in the session's
    warehouse). Only once it is complete does the catalog point the table to it, so a job
    that stops before that leaves the earlier version readable. Earlier folders stay for
    queries that still read them; removing old ones is left to operations. A table whose
    columns differ from ``schema`` is dropped and created anew, which takes two steps.
    Returns the table as it now reads.
    """
    spark = df.sparkSession
    folder = f"{(path or output_path(spark, 'published', table)).rstrip('/')}/version={uuid.uuid4().hex}"
    conform(df, schema).write.format(fmt).save(folder)
    if spark.catalog.tableExists(table):
        known = [(f.name, f.dataType) for f in spark.table(table).schema]
        if known == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source=fmt, schema=schema)
    return spark.table(table)
