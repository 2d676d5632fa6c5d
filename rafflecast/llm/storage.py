"""Intermediate tables and fixed-size summaries that text operators share between stages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.session import shared_path, ship_package


#: Spark's default limit of bytes per Arrow batch, and the one for whole texts.
_BATCH_BYTES, _TEXT_BATCH_BYTES = "67108864b", "4m"


def prepare(spark: SparkSession) -> None:
    """Make a session ready for tasks on whole texts.

    Ships this package to the executors. Unless the session has its own limit, texts go to
    Python in small batches: several copies of a batch are in memory at once.
    """
    ship_package(spark)
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == _BATCH_BYTES:
        spark.conf.set(name, _TEXT_BATCH_BYTES)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to the shared folder and read back.

    This cuts lineage, so that a lost executor costs no recomputation, and later readers
    scan only the columns they need.
    """
    path = shared_path(df.sparkSession, "stages", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of an array that are combined together.
_SLICE = 32_768


def combined(partials: DataFrame, size: int, dtype: type, combine: np.ufunc = np.add) -> np.ndarray:
    """Element-wise sum, or other ufunc, of the arrays in the only (binary) column.

    The arrays have a fixed size and are cut into slices, which are shuffled and combined each
    by itself, so no task holds many arrays. Without rows the result is all zeros.
    """
    name, width = partials.columns[0], np.dtype(dtype).itemsize
    starts = F.sequence(F.lit(0), F.lit(max(size * width - 1, 0)), F.lit(_SLICE))
    slices = partials.select(name, F.explode(starts).alias("start")).select(
        "start", F.substring(F.col(name), F.col("start") + 1, F.lit(_SLICE)).alias("cells"))

    def together(rows: pa.Table) -> pa.Table:
        total = None
        for cells in rows.column("cells"):
            part = np.frombuffer(cells.as_buffer(), dtype)
            total = part if total is None else combine(total, part)
        return pa.table([rows.column("start")[:1], pa.array([total.tobytes()], pa.binary())], ["start", "cells"])
    out = np.zeros(size, dtype)
    for start, cells in slices.groupBy("start").applyInArrow(together, "start int, cells binary").collect():
        part = np.frombuffer(cells, dtype)
        out[start // width:start // width + len(part)] = part
    return out


def _places(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = values.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    first = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    return first, (mixed & np.uint64((1 << bits) - 1)).astype(np.int64)


class ValueFilter:
    """A Bloom filter of fixed size over a long column: it may pass others, never drops a member.

    It thins a large table before a join with ``members`` shuffles it; the join still decides.
    """

    def __init__(self, members: DataFrame, bits: int = 26):
        name = members.columns[0]

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(1 << bits - 3, np.uint8)
            for batch in batches:
                for at in _places(batch.column(0).to_numpy(), bits):
                    np.bitwise_or.at(seen, at >> 3, (128 >> (at & 7)).astype(np.uint8))
            yield pa.record_batch([pa.array([seen.tobytes()], pa.binary())], ["seen"])

        marks = members.where(F.col(name).isNotNull()).select(name).mapInArrow(mark, "seen binary")
        seen = combined(marks, 1 << bits - 3, np.uint8, np.bitwise_or)
        self._bits = bits
        self._seen = members.sparkSession.sparkContext.broadcast(seen)

    def column(self, values: Column) -> Column:
        """Whether each value may be a member."""
        seen, bits = self._seen, self._bits

        @F.arrow_udf("boolean")
        def may_hold(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                first, second = _places(batch.to_numpy(zero_copy_only=False), bits)
                hit = [seen.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
                       for at in (first, second)]
                yield pa.array((hit[0] & hit[1]).astype(bool))
        return may_hold(values)
