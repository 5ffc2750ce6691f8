"""A Bloom filter of keys that are too many to broadcast, built and probed by plain expressions.

All the bits of a key lie in one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter is therefore an aggregation by word, and a probe
is a broadcast join on it. A key that was added always passes, and so do a few that were not.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.shaping import unique_column_name

# At this load, one absent key in about 200 passes.
KEYS_PER_WORD = 4
# The largest filter, which bounds the broadcast, and its heaviest load: one in 6 then passes.
MAX_WORDS = 1 << 22
MAX_KEYS = 16 * MAX_WORDS
# The lowest bits of a key's hash pick up to so many places in its word, and the others the word.
MAX_PLACES, PLACE_BITS = 6, 6


@dataclass(frozen=True)
class BloomFilter:
    """A filter's size in ``words``, and at how many ``places`` of its word a key sets a bit."""

    words: int
    places: int

    @classmethod
    def sized_for(cls, n_keys: int) -> "BloomFilter":
        words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        best_places = math.floor(math.log(2) * 64 * words / max(n_keys, 1))
        return cls(words, min(max(best_places, 1), MAX_PLACES))

    def keep(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """The rows of ``df`` that may match a row of ``keys`` in the columns of that."""
        return self._probe(df, keys, "left_semi")

    def rule_out(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """All the rows that ``keep`` leaves out, none of which has a match."""
        return self._probe(df, keys, "left_anti")

    def _probe(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        word = unique_column_name(df, "word")
        bits = unique_column_name(df, "bits")
        own_word, own_bits = self._word_and_bits(keys.columns)
        # Equal values have equal hashes only if they have the same type.
        alike = keys.select(
            *(F.col(n).try_cast(df.schema[n].dataType) for n in keys.columns)
        )
        filled = alike.groupBy(own_word.alias(word)).agg(F.bit_or(own_bits).alias(bits))
        is_set = (F.col(word) == own_word) & (
            own_bits.bitwiseAND(F.bitwise_not(bits)) == 0
        )
        return df.join(F.broadcast(filled), is_set, how)

    def _word_and_bits(self, key: Sequence[str]) -> tuple[Column, Column]:
        hashed = F.xxhash64(*key)
        one = F.lit(1).cast("bigint")
        places = (
            F.shiftright(hashed, n * PLACE_BITS).bitwiseAND(63)
            for n in range(self.places)
        )
        bits = (
            F.call_function("shiftleft", one, place.cast("int")) for place in places
        )
        word = F.shiftrightunsigned(hashed, MAX_PLACES * PLACE_BITS) % self.words
        return word, reduce(lambda some, bit: some.bitwiseOR(bit), bits)
