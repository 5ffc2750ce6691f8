"""A variable-length q-gram index for finding word pairs at edit distance 1.

A gram is extended one character at a time while it is frequent, so common substrings get long
grams and all posting lists stay short. A single edit can only destroy nearby grams, and an upper
bound on their number is computed per word. A matching word can be missing from at most that many
of the word's posting lists, so candidates are generated by merging the shortest lists with a count
filter and then verified (Li, Wang and Yang, "VGRAM: improving performance of approximate queries
on string collections using variable-length grams", 2007).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.batches import to_code_points, ragged_indices, runs
from faultlens.llm.words import GOLDEN_RATIO_64, mix64

SHORTEST, LONGEST = 2, 5
# Padding characters, so a word's first and last letters appear in as many grams as the others.
BEFORE, AFTER = "\x02", "\x03"
NO_SYMBOL = -1

# A gram is frequent if its count exceeds both this fraction of all positions and the minimum
# count. The ratio bounds the dictionary size to fewer than 1 / ratio grams of each length.
FREQUENT_MIN_RATIO = 1 / 8_192
FREQUENT_MIN_COUNT = 16
# Also merge lists up to this multiple of the longest required one; each raises the count threshold.
LIST_SLACK = 2
SYMBOLS_PER_BATCH = 1 << 22


class Grams(NamedTuple):
    """The gram at each position of a batch of padded words, one row per word.

    ``kept`` is false for a gram subsumed by the previous one. ``affected`` is the maximum number of
    a word's kept grams that a single deletion or substitution can destroy.
    """

    hashes: np.ndarray
    kept: np.ndarray
    affected: np.ndarray


class GramDictionary:
    """The internal nodes of a pruned frequency trie: grams frequent enough to need extending."""

    def __init__(self, frequent_grams: Sequence[str]):
        self.size = len(frequent_grams)
        self._frequent = _hash_texts(frequent_grams)
        self._frequent_tails = _hash_texts([gram[1:] for gram in frequent_grams])

    @classmethod
    def fit(
        cls, words: DataFrame, frequent_share: float = FREQUENT_MIN_RATIO
    ) -> "GramDictionary":
        """Count the grams in the ``word`` column and build a dictionary of the frequent ones."""
        n_positions = words.agg(F.sum(F.length("word") + LONGEST + 1)).first()[0] or 0
        padded = F.concat(F.lit(BEFORE * LONGEST), "word", F.lit(AFTER * (LONGEST - 1)))
        stems = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{LONGEST - 1}}}))."))
        prefixes = F.array(
            *(F.substring("stem", 1, size) for size in range(SHORTEST, LONGEST))
        )
        frequent_df = (
            words.select(F.explode(stems).alias("stem"))
            .groupBy("stem")
            .count()
            .withColumn("gram", F.explode(prefixes))
            .groupBy("gram")
            .agg(F.sum("count").alias("places"))
            .filter(
                F.col("places") > max(frequent_share * n_positions, FREQUENT_MIN_COUNT)
            )
        )
        return cls(frequent_df.toArrow()["gram"].to_pylist())

    def decompose(self, words: np.ndarray) -> Grams:
        """Decompose equal-length words, given as rows of code points, into grams."""
        length = words.shape[1]
        pad_values = (0, 0), (ord(BEFORE), ord(AFTER))
        padded = np.pad(words, ((0, 0), (LONGEST, LONGEST)), constant_values=pad_values)
        shape = len(words), length + LONGEST + 1
        hashes = stems = np.zeros(shape, np.uint64)
        sizes = np.zeros(shape, np.int8)
        active = np.ones(shape, bool)
        for offset in range(LONGEST):
            if offset >= SHORTEST:
                active &= _is_in(hashes, self._frequent)
            extended = _extend_hashes(hashes, padded[:, offset : offset + shape[1]])
            stems = np.where(active, hashes, stems)
            hashes = np.where(active, extended, hashes)
            sizes += active
        kept = np.diff(sizes, prepend=0) >= 0

        # An edit destroys the grams that overlap its position. The next gram can also become
        # subsumed by its new predecessor if a frequent gram ends with its stem.
        destroyed = (kept & _is_in(stems, self._frequent_tails))[
            :, LONGEST + 1 :
        ].astype(np.int8)
        for offset in range(LONGEST):
            destroyed += (kept & (sizes > offset))[
                :, LONGEST - offset : LONGEST - offset + length
            ]
        return Grams(hashes, kept, destroyed.max(axis=1, initial=0))


class GramIndex:
    """An inverted index over distinct words of two consecutive lengths.

    Word ids are assigned to ``shorter_words`` first, then ``longer_words``. Posting lists are keyed
    by blocking key (from ``blocks``), gram and position. A shorter word is also indexed at the next
    position, to account for a deletion before the gram.
    """

    def __init__(
        self,
        dictionary: GramDictionary,
        shorter_words: np.ndarray,
        longer_words: np.ndarray,
        blocks: np.ndarray,
    ):
        padded = np.pad(shorter_words, ((0, 0), (0, 1)), constant_values=NO_SYMBOL)
        self._words = np.vstack([padded, longer_words])
        self._blocks = blocks
        self._first = len(shorter_words)
        shorter_grams = dictionary.decompose(shorter_words)
        self._grams = dictionary.decompose(longer_words)
        n_positions = self._grams.kept.shape[1]
        cell_mask = np.uint64((1 << (len(blocks) * n_positions).bit_length()) - 1)

        def encode_postings(grams: Grams, first_id: int, shift: int) -> np.ndarray:
            """Pack the list key into the high bits, and the word id and position into the low."""
            row, pos = np.nonzero(grams.kept)
            list_keys = mix64(
                _extend_hashes(
                    grams.hashes[grams.kept], blocks[row + first_id] + pos + shift
                )
            )
            return list_keys & ~cell_mask | ((row + first_id) * n_positions + pos).view(
                np.uint64
            )

        sources = [
            (shorter_grams, 0, 0),
            (shorter_grams, 0, 1),
            (self._grams, self._first, 0),
        ]
        postings = np.sort(
            np.concatenate([encode_postings(*source) for source in sources])
        )
        list_keys = postings & ~cell_mask
        cells = (postings & cell_mask).view(np.int64)
        offsets = np.arange(len(postings))
        starts = np.maximum.accumulate(
            np.where(list_keys != np.roll(list_keys, 1), offsets, 0)
        )
        # Each word scans its posting lists only up to its own entry, so each pair is found once.
        spans = np.full((2, len(blocks) * n_positions), len(postings))
        spans[:, cells] = starts, offsets - starts
        self._starts, self._sizes = spans.reshape(2, -1, n_positions)[:, self._first :]
        self._listed = cells // n_positions

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (longer word, earlier word) id pairs that pass the count filter.

        The first gram is all padding and survives any edit, so there is always a list to merge.
        """
        affected = self._grams.affected
        sizes = self._sizes
        max_required_size = np.take_along_axis(
            np.sort(sizes), affected[:, None], axis=1
        )
        merge_mask = self._grams.kept & (sizes <= LIST_SLACK * max_required_size)
        min_count = merge_mask.sum(axis=1) - affected
        cost = (sizes * merge_mask).sum(axis=1)
        n_words, length = self._words.shape
        for batch in runs((np.cumsum(cost) - cost) * length // SYMBOLS_PER_BATCH):
            list_rows = np.nonzero(merge_mask[batch])[0] + batch.start
            list_idx, offsets = ragged_indices(sizes[batch][merge_mask[batch]])
            posting_ids = self._listed[
                self._starts[batch][merge_mask[batch]][list_idx] + offsets
            ]
            pairs, counts = np.unique(
                list_rows[list_idx] * n_words + posting_ids, return_counts=True
            )
            query_rows, candidate_ids = np.divmod(pairs, n_words)
            meets_threshold = counts >= min_count[query_rows]
            yield query_rows[meets_threshold] + self._first, candidate_ids[
                meets_threshold
            ]

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidate pairs at edit distance 1, with their first mismatch position."""
        for query_ids, candidate_ids in self.candidates():
            left = self._words[query_ids]
            right = self._words[candidate_ids]
            mismatches = left != right
            edit_pos = mismatches.argmax(axis=1)
            suffix_mask = np.arange(left.shape[1] - 1) >= edit_pos[:, None]
            is_deletion = ~((left[:, 1:] != right[:, :-1]) & suffix_mask).any(axis=1)
            is_match = np.where(
                candidate_ids < self._first, is_deletion, mismatches.sum(axis=1) == 1
            )
            is_match &= self._blocks[query_ids] == self._blocks[candidate_ids]
            yield query_ids[is_match], candidate_ids[is_match], edit_pos[is_match]


def to_code_point_matrix(words: Sequence[str], length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    return to_code_points("".join(words)).reshape(len(words), length)


def _extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 29)) + symbols.astype(np.uint64) + 1) * GOLDEN_RATIO_64


def _hash_texts(grams: Sequence[str]) -> pa.Array:
    hashes = []
    for size in range(1, LONGEST):
        symbols = to_code_point_matrix(
            [gram for gram in grams if len(gram) == size], size
        )
        hashes.append(np.zeros(len(symbols), np.uint64))
        for column in symbols.T:
            hashes[-1] = _extend_hashes(hashes[-1], column)
    return pa.array(np.concatenate(hashes))


def _is_in(hashes: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return np.asarray(pc.is_in(hashes.ravel(), value_set)).reshape(hashes.shape)
