"""Bloom filters implemented with built-in functions, used to prefilter a large table before a shuffle.

The filter is split into blocks of eight words, and a key sets one bit in each word of one block (Putze, Sanders and
Singler, 2007). It can therefore be built with one `bit_or` aggregation and probed with one lookup in the scan stage.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns

MAX_BYTES_CONFIG_KEY = "spark.billsieve.bloomFilterBytes"
MAX_BYTES = 128 * 2**20

# The false positive rate is about 1 in 250 at 12 bits per key, and about 1 in 3 at 4 bits per key.
_BITS_PER_KEY = 12
_MIN_BITS_PER_KEY = 4

_WORD_MASKS = {
    f"_word{word}": f"shiftleft(1L, int(shiftright(_key_hash, {6 * word}) & 63))"
    for word in range(8)
}
_BLOCK_BYTES = 8 * len(_WORD_MASKS)


def _get_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BYTES_CONFIG_KEY, str(MAX_BYTES)))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over `keys`, sized for about `count` rows. An underestimate raises the false positive rate.

    `spark.billsieve.bloomFilterBytes` (default 128 MB) limits the size of the filter, and so of the broadcast.
    """

    keys: DataFrame
    count: int

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives. Key column types must match on both sides.

        If there are too many keys for the filter to be selective, it is not built and all rows are returned.
        """
        return self._probe(df, "left_semi") if self._is_worth_building else df

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that `sift` filters out, which are guaranteed not to match any key."""
        return self._probe(df, "left_anti") if self._is_worth_building else df.limit(0)

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` that is true for the rows `sift` would keep, in a single pass."""
        if not self._is_worth_building:
            return df.withColumn(flag_column, F.lit(True))
        return self._probe(df, "left").select(
            *df.columns, F.col("_filled").isNotNull().alias(flag_column)
        )

    @property
    def _is_worth_building(self) -> bool:
        return self.count * _MIN_BITS_PER_KEY <= 8 * _get_max_bytes(
            self.keys.sparkSession
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        blocks = (
            self._hashed(self.keys)
            .groupBy("_block")
            .agg(
                *aliased_columns(
                    **{word: f"bit_or({mask})" for word, mask in _WORD_MASKS.items()}
                )
            )
        )
        all_bits_set = " AND ".join(
            f"{word} & {mask} <> 0" for word, mask in _WORD_MASKS.items()
        )
        blocks = F.broadcast(blocks.withColumnRenamed("_block", "_filled"))
        probed = self._hashed(df).join(
            blocks, F.expr(f"_block = _filled AND {all_bits_set}"), how
        )
        return probed.drop("_key_hash", "_block")

    def _hashed(self, df: DataFrame) -> DataFrame:
        size_bytes = min(
            ceil(self.count * _BITS_PER_KEY / 8), _get_max_bytes(self.keys.sparkSession)
        )
        block = aliased_columns(
            _block=f"pmod(xxhash64(_key_hash), {max(1, size_bytes // _BLOCK_BYTES)})"
        )
        return df.withColumn("_key_hash", F.xxhash64(*self.keys.columns)).select(
            "*", *block
        )
