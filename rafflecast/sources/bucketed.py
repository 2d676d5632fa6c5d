"""Tables stored in buckets of the same keys, so that joins on those keys need no shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rafflecast.session import output_path


def store_bucketed(tables: Mapping[str, DataFrame], keys: Sequence[str], buckets: int,
                   suffix: str = "bucketed") -> dict[str, DataFrame]:
    """Store every table in the catalog as ``<name>_<suffix>``, bucketed and sorted by ``keys``.

    Rows are shuffled to their buckets first, so each bucket is one sorted file. Tables that
    share keys and number of buckets are joined bucket by bucket from then on. Each call
    writes new folders in the session's warehouse and points the catalog to them; earlier
    ones stay for queries that still read them. Returns the tables as they now read.
    """
    stored = {}
    for name, df in tables.items():
        spark, table = df.sparkSession, f"{name}_{suffix}"
        folder = output_path(spark, "bucketed", table, f"version={uuid.uuid4().hex}")
        new = f"{table}_{uuid.uuid4().hex}"
        (df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", folder).saveAsTable(new))
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
        stored[name] = spark.table(table)
    return stored
