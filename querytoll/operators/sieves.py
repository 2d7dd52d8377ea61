"""Bloom filters that drop rows with no join match before they are aggregated or shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr, xxhash64

from querytoll.operators.lineage import materialise

# Maximum Bloom filter size in 64-bit words, enough for about twenty million keys.
_BLOOM_WORDS = 1 << 21
SIEVE_CAPACITY = 10 * _BLOOM_WORDS


def _word(key_hash: str) -> str:
    return f"{key_hash} & {_BLOOM_WORDS - 1}"


def _bits(key_hash: str) -> str:
    """Return the SQL expression for the three bits that a key sets in its word."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 38, 44)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of `words`, whose bounded size makes it safe to broadcast.

    It has no false negatives, but its false positive rate grows with the number of keys, so it can only pre-filter
    a join, never replace it. `flag` is the name of the column that stores the probe result.
    """

    words: DataFrame
    flag: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        join_key_sets: Sequence[Sequence[str]],
        flag: str = "may_be_held",
    ) -> Self:
        """Build a filter from the key values in `df` for each of the `join_key_sets`."""
        hashes = df.select(
            explode(array(*(xxhash64(*keys) for keys in join_key_sets))).alias(
                "key_hash"
            )
        )
        words = hashes.groupBy(expr(f"{_word('key_hash')} AS _word"))
        return cls(words.agg(expr(f"bit_or({_bits('key_hash')}) AS _bits")), flag)

    def sift(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Keep the rows whose `keys` may be in the filter. Key types must match those it was built from."""
        return self._probe(df, keys, "left_semi")

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the `flag` column, which is true for the rows that `sift` keeps."""
        probed = self._probe(df, keys, "left")
        return probed.withColumn(self.flag, expr("_word IS NOT NULL")).drop(
            *self.words.columns
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose `keys` may be in the filter and rows whose `keys` definitely are not.

        Each result scans all of `df`, unless it comes from `store_by_bloom_match`.
        """
        if self.flag in df.columns:
            return df.filter(self.flag), df.filter(f"NOT {self.flag}")
        return self.sift(df, keys), self._probe(df, keys, "left_anti")

    def _probe(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        key_hash = f"xxhash64({', '.join(keys)})"
        might_contain = expr(
            f"_word = {_word(key_hash)} AND ({_bits(key_hash)}) & ~_bits = 0"
        )
        return df.join(broadcast(self.words), might_contain, how)


def store_by_bloom_match(
    df: DataFrame, *probes: tuple[BloomFilter, Sequence[str]]
) -> DataFrame:
    """Materialise `df` once, partitioned by the result of probing each Bloom filter with its keys."""
    for bloom_filter, keys in probes:
        df = bloom_filter.mark(df, keys)
    return materialise(df, divided_by=[bloom_filter.flag for bloom_filter, _ in probes])
