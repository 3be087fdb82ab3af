"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame of bounded size.

A key's hash selects one block of eight 64-bit lanes, and one bit in each lane. The filter is built with an aggregation
by block and probed with a broadcast join on the block index, so both run in generated code. A key takes 3 bytes,
compared with about 90 in a hash table. At `MAX_BYTES` the filter stops growing and its false positive rate rises; it
never produces false negatives.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BYTES = 256 << 20
# Gives a false positive rate of about 1 in 10,000. A quarter as many bits gives about 1 in 10.
BITS_PER_KEY = 24
_N_LANES, _LANE_BITS = 8, 64
# Size of one block as a row in a broadcast hash table.
_BLOCK_BYTES = 96


class BloomFilter(NamedTuple):
    """Tests membership of another DataFrame's `key` column, which must have the type the filter was built from."""

    key: str
    blocks: DataFrame
    n_blocks: int
    n_keys: int

    @classmethod
    def of(cls, df: DataFrame, key: str, n_keys: int) -> "BloomFilter":
        """Build a filter from the `key` column, sized for `n_keys` values."""
        n_blocks = max(
            min(
                math.ceil(n_keys * BITS_PER_KEY / (_N_LANES * _LANE_BITS)),
                MAX_BYTES // _BLOCK_BYTES,
            ),
            1,
        )
        lanes = (
            expr(f"bit_or({_bit_mask_sql(key, lane)}) AS _lane{lane}")
            for lane in range(_N_LANES)
        )
        return cls(
            key,
            df.groupBy(expr(f"{_block_index_sql(key, n_blocks)} AS _block")).agg(
                *lanes
            ),
            n_blocks,
            n_keys,
        )

    @property
    def false_positive_rate(self) -> float:
        """Estimated fraction of absent keys that pass the filter."""
        return (1 - math.exp(-self.n_keys / (self.n_blocks * _LANE_BITS))) ** _N_LANES

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._ask(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of `passed`: rows whose key is definitely not in the filter."""
        return self._ask(df, "left_anti")

    def _ask(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = (
            f"_lane{lane} & {_bit_mask_sql(self.key, lane)} != 0"
            for lane in range(_N_LANES)
        )
        condition = " AND ".join(
            (f"_block = {_block_index_sql(self.key, self.n_blocks)}", *bit_checks)
        )
        return df.join(broadcast(self.blocks), expr(condition), how)


def _block_index_sql(key: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {n_blocks})"


def _bit_mask_sql(key: str, lane: int) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64({key}, 1), {6 * lane}) & {_LANE_BITS - 1}))"
