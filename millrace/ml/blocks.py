"""Training examples packed into matrices and cached on the executors for iterative solvers."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.scaling import Scaler
from millrace.operators.materialize import cached

# Maximum number of partial sums collected to the driver. Above this, they are first reduced to this many partitions.
MAX_FETCHED_SUMS = 64

# Bounds on the bytes per task. A pass does little work per row, so use as few tasks as will keep all cores busy.
MIN_TASK_BYTES = 4 * 2**20
MAX_TASK_BYTES = 256 * 2**20

_NUMBER_BYTES = 8


class ExampleBlocks:
    """Binary classification examples as matrices of signed rows: features scaled by ``scaler``, negated for label 0.

    Linear losses depend only on the margin times the sign of the label, so the rows need no labels. They are
    stored unscaled, each followed by its sign, so the same copy is used to fit the scaler and to train.
    """

    def __init__(self, blocks_df: DataFrame, width: int, scaler: Scaler | None):
        reference_row = F.min(F.substring("numbers", 1, _NUMBER_BYTES * width))
        total_bytes, origin = blocks_df.agg(
            F.coalesce(F.sum(F.length("numbers")), F.lit(0)), reference_row
        ).first()
        cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            min(cores, total_bytes // MIN_TASK_BYTES),
            math.ceil(total_bytes / MAX_TASK_BYTES),
            1,
        )
        self._blocks = blocks_df.coalesce(self._tasks)
        self._width = width
        self.scaler = scaler or (
            self._fit_scaler(np.frombuffer(origin))
            if total_bytes
            else Scaler.identity(width)
        )

    def mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``sum_fn`` over all scaled, signed matrices in one pass, and divide by the number of examples."""
        means = np.array(self.scaler.means)
        factors = self.scaler.factors
        total, count = self._sum(
            lambda raw: sum_fn((raw[:, :-1] - means) * factors * raw[:, -1:])
        )
        return total / max(count, 1)

    def _fit_scaler(self, origin: np.ndarray) -> Scaler:
        """Fit the scaler, shifting by one example for numerical stability and so constant features sum to exactly 0."""

        def sum_moments(raw: np.ndarray) -> np.ndarray:
            shifted = raw[:, :-1] - origin
            return np.stack([shifted.sum(axis=0), np.square(shifted).sum(axis=0)])

        (sums, sums_of_squares), count = self._sum(sum_moments)
        variances = np.maximum(sums_of_squares - sums * (sums / count), 0) / max(
            count - 1, 1
        )
        return Scaler(
            tuple((origin + sums / count).tolist()), tuple(np.sqrt(variances).tolist())
        )

    def _sum(
        self, sum_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, int]:
        """Return the sum of ``sum_fn`` over all unscaled matrices, and the number of examples."""
        n_columns = self._width + 1
        zero_value = sum_fn(np.empty((0, n_columns)))

        def make_aggregator(map_fn: Callable[[np.ndarray], np.ndarray]) -> Callable:
            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                arrays = (
                    np.frombuffer(value.as_buffer())
                    for batch in batches
                    for value in batch["numbers"]
                )
                yield pa.record_batch(
                    {
                        "numbers": [
                            sum(
                                map(map_fn, arrays), np.zeros(zero_value.size + 1)
                            ).tobytes()
                        ]
                    }
                )

            return sum_partition

        def sum_and_count(block: np.ndarray) -> np.ndarray:
            return np.append(
                sum_fn(block.reshape(-1, n_columns)), block.size // n_columns
            )

        partial_sums_df = self._blocks.mapInArrow(
            make_aggregator(sum_and_count), self._blocks.schema
        )
        if self._tasks > MAX_FETCHED_SUMS:
            partial_sums_df = partial_sums_df.repartition(MAX_FETCHED_SUMS).mapInArrow(
                make_aggregator(np.asarray), self._blocks.schema
            )
        total = sum(
            (np.frombuffer(row["numbers"]) for row in partial_sums_df.collect()),
            np.zeros(zero_value.size + 1),
        )
        return total[:-1].reshape(zero_value.shape), int(total[-1])


@contextmanager
def packed(
    examples: DataFrame, width: int, scaler: Scaler | None = None
) -> Iterator[ExampleBlocks]:
    """Pack and cache examples of ``width`` features for the duration of the context, standardized by default."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(batch.num_rows, width)
            )
            yield pa.record_batch(
                {
                    "numbers": [
                        np.column_stack([features, batch["sign"].to_numpy()]).tobytes()
                    ]
                }
            )

    sign = F.when(F.col("label") == 1, 1.0).otherwise(-1.0).alias("sign")
    with cached(
        examples.select("features", sign).mapInArrow(pack_partition, "numbers binary")
    ) as blocks_df:
        yield ExampleBlocks(blocks_df, width, scaler)
