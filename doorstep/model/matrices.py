"""Distributed summation of matrices computed per partition."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchMatrixFn = Callable[[pa.RecordBatch], np.ndarray]


def sum_over_batches(df: DataFrame, matrix_fn: BatchMatrixFn) -> np.ndarray:
    """Sum `matrix_fn` over all Arrow batches of a non-empty DataFrame. Partial sums are aggregated by matrix row."""
    return _as_matrix(_sum_matrix_rows(df, matrix_fn).toArrow())


def solve_from_sum(
    df: DataFrame, matrix_fn: BatchMatrixFn, solve: Callable[[np.ndarray], list]
) -> list[list[float]]:
    """Apply `solve` to the sum of `matrix_fn` over all batches. It runs on an executor, so the sum is not collected.

    Each partial sum is sent as a single binary value, since element-wise conversion takes as long as computing it.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(matrix_fn, batches))
        buffer = BytesIO()
        if np.ndim(partial_sum):
            np.save(buffer, partial_sum)
            yield pa.record_batch({"packed": [buffer.getvalue()]})

    def merge_and_solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.load(BytesIO(payload.as_py()))
            for batch in batches
            for payload in batch["packed"]
        )
        yield pa.record_batch({"solved": solve(total)})

    solution_df = (
        df.mapInArrow(sum_partition, "packed binary")
        .repartition(1)
        .mapInArrow(merge_and_solve, "solved array<double>")
    )
    return solution_df.toArrow()["solved"].to_pylist()


def _sum_matrix_rows(df: DataFrame, matrix_fn: BatchMatrixFn) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(matrix_fn, batches))
        if np.ndim(partial_sum):
            yield pa.record_batch(
                {"line": np.arange(len(partial_sum)), "sums": list(partial_sum)}
            )

    by_row_index = df.mapInArrow(
        sum_partition, "line bigint, sums array<double>"
    ).groupBy("line")
    return by_row_index.agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )


def _as_matrix(matrix_rows: pa.Table) -> np.ndarray:
    return (
        matrix_rows.sort_by("line")["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(matrix_rows), -1)
    )
