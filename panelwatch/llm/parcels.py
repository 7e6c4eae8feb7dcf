"""Shuffle large numbers of small records by packing them into a few Spark rows.

Each task emits one packed row per bucket, holding that bucket's values for every column as bytes.
When there are so many buckets that each row would hold very few records, the records are first
shuffled to coarser buckets and repacked there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from panelwatch.llm.arrays import (
    to_binary_array,
    flat_bytes,
    run_offsets,
    stable_argsort,
)

DIRECT_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketedRecords:
    """Packs and shuffles records into up to 2^32 buckets. ``columns`` maps column names to NumPy dtypes."""

    n_buckets: int
    columns: Mapping[str, type]

    @property
    def schema(self) -> str:
        """The Spark schema of the rows returned by :meth:`pack`."""
        return ", ".join(
            ["bucket long", *(f"{name} binary" for name in ("onward", *self.columns))]
        )

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows by bucket. Runs on executors."""
        return self._packed(buckets, columns, self._coarse_bits)

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by their records' final bucket, repacking coarse buckets first if needed."""

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in map(pa.table, batches):
                yield self._packed(
                    _unpack_values(table["onward"], np.uint32), self.unpack(table), 0
                )

        if self._coarse_bits:
            rebalanced_df = packed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            packed_df = rebalanced_df.mapInArrow(repack, self.schema)
        return packed_df.groupBy("bucket")

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack rows into one NumPy array per column. Runs on executors."""
        return [
            _unpack_values(table[name], dtype) for name, dtype in self.columns.items()
        ]

    @property
    def _coarse_bits(self) -> int:
        return (
            self.n_buckets.bit_length() // 2 if self.n_buckets > DIRECT_BUCKETS else 0
        )

    def _packed(
        self, buckets: np.ndarray, columns: Sequence[np.ndarray], coarse_bits: int
    ) -> pa.RecordBatch:
        buckets = buckets.astype(np.uint32)
        order = stable_argsort(buckets)
        buckets = buckets[order]
        offsets = run_offsets(buckets >> coarse_bits)
        cells = {
            name: to_binary_array(column.astype(dtype, copy=False)[order], offsets)
            for (name, dtype), column in zip(self.columns.items(), columns, strict=True)
        }
        final_buckets = to_binary_array(
            buckets, offsets if coarse_bits else 0 * offsets
        )
        return pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int64) >> coarse_bits,
                "onward": final_buckets,
            }
            | cells
        )


def _unpack_values(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([flat_bytes(chunk)[0] for chunk in cells.chunks]).view(kind)
