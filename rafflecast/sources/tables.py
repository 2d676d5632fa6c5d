"""The input tables under their declared schemas, from a folder or from any other source."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rafflecast.schemas import INPUT_SCHEMAS
from rafflecast.sources.published import conform


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table ``<tables_dir>/<name>.parquet`` under its declared schema."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy access to the input tables: ``Tables(spark, source).raffle_editions``.

    ``source`` is a folder of parquet tables, or a mapping of table names to DataFrames
    (read from a database, a warehouse or other jobs), whose columns are cast by name.
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame]):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if isinstance(self.source, str):
            df = read_table(self.spark, self.source, name)
        elif name in self.source:
            df = conform(self.source[name], INPUT_SCHEMAS[name])
        else:
            raise KeyError(f"the job needs the table {name}, which its source doesn't have")
        self.__dict__[name] = df
        return df

    @cached_property
    def names(self) -> list[str]:
        return sorted(INPUT_SCHEMAS)
