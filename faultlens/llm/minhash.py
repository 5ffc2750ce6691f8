"""MinHash fingerprints of texts.

A fingerprint holds the minimum hash of a text's word shingles under each of many permutations. Two
texts match at a given position with probability equal to their Jaccard similarity (Broder, "On
the resemblance and containment of documents", 1997). The permutations are ``a * x + b`` modulo
2 ** 64 with odd ``a``, whose upper 32 bits form a universal hash family.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from faultlens.domain import SEED
from faultlens.llm.batches import (
    to_list_array,
    configure_text_tasks,
    text_slices,
    to_utf8_bytes,
)
from faultlens.llm.words import (
    GOLDEN_RATIO_64,
    ShingleSets,
    mix64,
    build_shingle_sets,
    tokenize,
)

MINHASH_DTYPE = np.dtype(">u4")


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash fingerprints, which are comparable only if built with the same settings."""

    permutations: int = 128
    shingle_words: int = 5
    seed: int = SEED

    def sets(self, texts: pa.Array) -> ShingleSets:
        return build_shingle_sets(tokenize(to_utf8_bytes(texts)), self.shingle_words)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature row per shingle set. An empty set's signature has all bits set."""
        coeffs = mix64(
            np.arange(1, 2 * self.permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + self.seed
        )
        non_empty = sets.sizes > 0
        starts = (np.cumsum(sets.sizes) - sets.sizes)[non_empty]
        min_hashes = np.full(
            (self.permutations, len(non_empty)), np.iinfo(np.uint64).max
        )
        permuted = np.empty_like(sets.hashes)
        for row, (multiplier, increment) in zip(min_hashes, coeffs.reshape(-1, 2)):
            np.multiply(sets.hashes, multiplier | 1, out=permuted)
            permuted += increment
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return (min_hashes.T >> 32).astype(MINHASH_DTYPE, order="C")

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature as bytes. Duplicate texts are hashed only once."""
        encoded = texts.fill_null("").dictionary_encode()
        distinct = encoded.dictionary
        batches = (
            self.signatures(self.sets(distinct[span])) for span in text_slices(distinct)
        )
        packed = pa.array(
            [row.tobytes() for batch in batches for row in batch], pa.binary()
        )
        return packed.take(encoded.indices)


def with_fingerprints(
    docs: DataFrame, hasher: MinHasher = MinHasher(), column: str = "text"
) -> DataFrame:
    """Add a binary ``fingerprint`` column, or an array of fingerprints if ``column`` is an array.

    Shingles are word n-grams with A-Z lower-cased; a text with too few words is a single shingle.
    A fingerprint depends only on the row's full text, so identical texts get identical
    fingerprints. Nulls are treated as empty, and all texts without words share one fingerprint.
    """
    configure_text_tasks(docs.sparkSession)

    @F.arrow_udf("binary")
    def minhash_texts(texts: pa.Array) -> pa.Array:
        return hasher.fingerprints(texts)

    @F.arrow_udf("array<binary>")
    def minhash_arrays(text_arrays: pa.Array) -> pa.Array:
        counts = pc.list_value_length(text_arrays).fill_null(0).to_numpy()
        return to_list_array(hasher.fingerprints(text_arrays.flatten()), counts)

    is_array = isinstance(docs.schema[column].dataType, ArrayType)
    return docs.withColumn(
        "fingerprint", (minhash_arrays if is_array else minhash_texts)(column)
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""
    size = F.lit(MINHASH_DTYPE.itemsize)
    starts = F.sequence(F.lit(1), F.length(left), size)
    matches = F.filter(
        starts, lambda i: F.substring(left, i, size) == F.substring(right, i, size)
    )
    return F.size(matches) * size / F.length(left)
