"""Latent directions of sparse rows, by a randomised singular value decomposition on Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rafflecast.llm.storage import combined


def latent_directions(rows: DataFrame, size: int, rank: int, rounds: int = 3,
                      seed: int = 1) -> np.ndarray:
    """The ``rank`` leading right singular vectors (``size`` x ``rank``) of sparse rows.

    ``rows`` has array columns ``terms`` (numbers below ``size``) and ``weights``. Each
    round multiplies a random basis by the matrix and its transpose: tasks add up their
    rows' share, an array of fixed size, and the driver only makes the sum orthogonal.
    """
    width = min(size, rank + 8)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width))
            for batch in batches:
                for terms, weights in zip(*batch.columns, strict=True):
                    at = terms.values.to_numpy(zero_copy_only=False)
                    w = weights.values.to_numpy(zero_copy_only=False)
                    total[at] += np.outer(w, w @ shared.value[at])  # terms of a row are distinct
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

        product = combined(rows.select("terms", "weights").mapInArrow(multiply, "total binary"),
                           size * width, np.float64).reshape(size, width)
        values, turn = np.linalg.eigh(basis.T @ product)
        leading = basis @ turn[:, ::-1][:, :rank]
        basis = np.linalg.qr(product)[0]
    return leading
