"""A size-bounded Bloom filter that avoids shuffling documents that cannot match in a join."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BITS, _BITS_PER_KEY, _PROBES = 2**28, 32, 6


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter, capped at 32 MB.

    Exceeding its capacity raises the false positive rate, but the downstream join still gives exact results.
    """

    cells: Broadcast

    @classmethod
    def of(cls, keys_df: DataFrame, key_hash: Column) -> BloomFilter:
        """Build a filter from the 64-bit `key_hash` of each row in `keys_df`, which should be materialized."""
        num_bits = min(
            _BITS_PER_KEY << max(keys_df.count(), 2**14).bit_length(), _MAX_BITS
        )
        low = key_hash.bitwiseAND(0xFFFFFFFF)
        high = F.shiftrightunsigned(key_hash, 32)
        probes_df = keys_df.select(
            F.explode(
                F.array(*((low + n * high) % num_bits for n in range(_PROBES)))
            ).alias("bit")
        )
        by_cell = probes_df.groupBy(F.shiftright("bit", 6).alias("cell"))
        nonzero_cells = by_cell.agg(
            F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS value")
        ).toArrow()
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["value"].to_numpy()
        return cls(keys_df.sparkSession.sparkContext.broadcast(cells))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that might be in the filter."""
        cells = self.cells.value
        candidate_indices = np.arange(len(hashes))
        for n in range(_PROBES):
            bit_positions = ((hashes & 0xFFFFFFFF) + n * (hashes >> 32)).view(
                np.int64
            ) & (len(cells) * 64 - 1)
            hit_indices = np.flatnonzero(
                (cells[bit_positions >> 6] >> (bit_positions & 63)) & 1
            )
            candidate_indices = candidate_indices[hit_indices]
            hashes = hashes[hit_indices]
        return candidate_indices

    def passes(self, key_hash: Column) -> Column:
        def might_contain(hashes: pa.Array) -> pa.Array:
            mask = np.zeros(len(hashes), bool)
            mask[self.passing(hashes.to_numpy().view(np.uint64))] = True
            return pa.array(mask)

        return F.arrow_udf(might_contain, "boolean")(key_hash)


def filter_with_bloom(
    rows: DataFrame,
    key: Column,
    listed: DataFrame,
    filter_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply `filter_fn` to the `rows` whose `key` might be in the first column of `listed`, and keep all other rows.

    `filter_fn` receives the candidate rows, including a few false positives that it should retain, and the name
    of a temporary column containing their key.
    """
    key_column = "key".rjust(max(map(len, rows.columns)) + 1, "_")
    might_match = BloomFilter.of(listed, F.xxhash64(listed.columns[0])).passes(
        F.xxhash64(key)
    )
    candidates_df = rows.filter(might_match).withColumn(key_column, key)
    return rows.filter(~might_match).unionByName(
        filter_fn(candidates_df, key_column).drop(key_column)
    )


def bloom_anti_join(
    rows: DataFrame, key: Column, excluded_keys_df: DataFrame
) -> DataFrame:
    """Anti join `rows` on `key` against the materialized, single-column `excluded_keys_df`, keeping all columns."""
    return filter_with_bloom(
        rows,
        key,
        excluded_keys_df,
        lambda candidates_df, key_column: candidates_df.join(
            excluded_keys_df.toDF(key_column), key_column, "left_anti"
        ),
    )
