"""Group the words of a corpus with more frequent spellings at edit distance 1.

Only the vocabulary and its counts are shuffled. Candidate matches are assigned to the same *block*,
blocks are packed into shards, and each task searches its shard with a variable-length gram index.
A block initially contains all words of two consecutive lengths. Oversized blocks are split by the
range of possible edit positions, since matching words are identical outside that range. This
preserves every pair and prevents common prefixes or suffixes from causing task skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.shaping import explode_rows, make_struct
from faultlens.llm.batches import runs
from faultlens.llm.variable_grams import GramDictionary, GramIndex, to_code_point_matrix
from faultlens.operators.joins import lookup
from faultlens.operators.sets import union_by_name
from faultlens.session import materialize, ship_library

# ASCII letters and the Latin-1 characters U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2

SYMBOLS_PER_BLOCK = 1 << 17
BLOCKS_PER_SHARD = 4
# Blocks with at most this many words are never split, regardless of word length.
MAX_UNSPLIT_WORDS = 8

PAIR_SCHEMA = "word string, n long, other string, other_n long"


def find_spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Apply ``group_variants`` to the extracted words that meet the minimum length and count."""
    vocabulary = count_words(extract_words(docs, min_length), min_length, min_count)
    return group_variants(vocabulary, dominance_ratio)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows. Every input row is processed
    regardless of its id, including duplicates.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", _ascii_lower(F.col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the row count ``n`` per ``word``, filtered by minimum count and code point length."""
    grouped = occurrences.filter(F.length("word") >= min_length).groupBy("word")
    return grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    dominance_ratio: float = DOMINANCE_RATIO,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each row of ``count_words``.

    ``n_near`` counts the word's neighbours, which differ by one inserted, deleted or substituted
    code point. ``form`` is the most frequent neighbour (ties go to the first in code point order)
    if it is at least ``dominance_ratio`` times as frequent as the word; otherwise ``form`` and
    ``form_n`` are null. ``root`` is the canonical spelling reached by following ``form``
    transitively, or the word itself if it has no form. Empty input produces no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    words = materialize(vocabulary.select("word", "n"))
    word, n, other, other_n = map(F.col, ("word", "n", "other", "other_n"))
    symmetric_pairs = [
        {"word": word, "near": make_struct(rank=-other_n, form=other)},
        {"word": other, "near": make_struct(rank=-n, form=word)},
    ]
    neighbours = (
        find_one_edit_pairs(words, symbols_per_block)
        .select(explode_rows(symmetric_pairs))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    )
    dominant_neighbour = F.when(
        -F.col("best.rank") >= dominance_ratio * n, F.col("best")
    )
    word_forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            dominant_neighbour["form"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            (-dominant_neighbour["rank"]).alias("form_n"),
        )
    )
    with_roots = lookup(
        word_forms, _resolve_form_roots(word_forms), "form", "word", "left"
    )
    root = F.coalesce("root", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_one_edit_pairs(
    words: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, with schema ``PAIR_SCHEMA``.

    ``words`` is the output of ``count_words``. It is read several times and should be materialized.
    """
    sc = words.sparkSession.sparkContext
    ship_library(words.sparkSession)
    dictionary_bc = sc.broadcast(GramDictionary.fit(words))
    blocks, n_symbols = _assign_blocks(words, symbols_per_block)
    n_shards = math.ceil(n_symbols / (BLOCKS_PER_SHARD * symbols_per_block))
    shard = F.pmod("block", F.lit(max(n_shards, sc.defaultParallelism)))
    return (
        blocks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _search_shard(table, dictionary_bc.value), PAIR_SCHEMA
        )
    )


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. On ASCII text, ``lower`` matches ``translate`` and is much faster."""
    translated = F.translate(word, ASCII_CAPITALS, ASCII_CAPITALS.lower())
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def _assign_blocks(words: DataFrame, symbols_per_block: int) -> tuple[DataFrame, int]:
    """Return one row per word and assigned ``block``, and the total symbol count of those rows.

    A block covers the pairs whose longer word has ``length`` symbols and whose first mismatch is
    at a position in ``[start, stop)``.
    """
    word_length = F.length("word")
    length = F.col("length")
    start = F.col("start")
    stop = F.col("stop")
    block_key = F.xxhash64(
        length, start, stop, F.left("word", start), F.right("word", length - stop)
    )
    midpoint = F.shiftright(start + stop, 1)
    split_ranges = explode_rows(
        [{"start": start, "stop": midpoint}, {"start": midpoint, "stop": stop}]
    )
    is_oversized = (F.col("symbols") > symbols_per_block) & (
        F.col("words") > MAX_UNSPLIT_WORDS
    )

    word_lengths = words.select(
        "word", "n", F.explode(F.array(word_length, word_length + 1)).alias("length")
    )
    pending = word_lengths.filter(length > 0).withColumns(
        {"start": F.lit(0), "stop": length}
    )
    assigned_dfs = []
    n_symbols = pending.agg(F.sum(length)).first()[0] or 0
    while True:
        pending = pending.withColumn("block", block_key)
        oversized = materialize(
            pending.filter(stop - start > 1)
            .groupBy("block")
            .agg(F.sum(length).alias("symbols"), F.count("*").alias("words"))
            .filter(is_oversized)
        )
        if not (n_extra_symbols := oversized.agg(F.sum("symbols")).first()[0]):
            return union_by_name([*assigned_dfs, pending]), n_symbols
        assigned_dfs.append(lookup(pending, oversized, "block", "word", "left_anti"))
        rows_to_split = materialize(
            lookup(pending, oversized, "block", "word", "left_semi")
        )
        pending = rows_to_split.select("word", "n", length, split_ranges)
        n_symbols = n_symbols + n_extra_symbols


def _search_shard(shard: pa.Table, dictionary: GramDictionary) -> pa.Table:
    pair_indices = np.hstack(
        [np.zeros((2, 0), np.int64), *_find_one_edit_rows(shard, dictionary)]
    )
    left_cols, right_cols = (
        shard.select(["word", "n"]).take(indices).columns for indices in pair_indices
    )
    return pa.table([*left_cols, *right_cols], names=["word", "n", "other", "other_n"])


def _find_one_edit_rows(
    shard: pa.Table, dictionary: GramDictionary
) -> Iterator[np.ndarray]:
    """Yield row index pairs at edit distance 1, each only from the block covering its edit position."""
    words = shard["word"].to_numpy()
    lengths, starts, stops, blocks = (
        shard[name].to_numpy() for name in ("length", "start", "stop", "block")
    )
    is_longer = np.fromiter(map(len, words), np.int64) == lengths
    order = np.lexsort((is_longer, lengths))
    for row_indices in (order[run] for run in runs(lengths[order])):
        length = lengths[row_indices[0]]
        longer_mask = is_longer[row_indices]
        if len(row_indices) > 1 and longer_mask.any():
            index = GramIndex(
                dictionary,
                to_code_point_matrix(words[row_indices[~longer_mask]], length - 1),
                to_code_point_matrix(words[row_indices[longer_mask]], length),
                blocks[row_indices],
            )
            for left, right, edit_positions in index.near_pairs():
                pairs = row_indices[np.stack([left, right])]
                yield pairs[
                    :,
                    (starts[pairs[0]] <= edit_positions)
                    & (edit_positions < stops[pairs[0]]),
                ]


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that has a form of its own, using pointer doubling."""
    edges = (
        word_forms.filter(F.col("form").isNotNull())
        .select("word", "form")
        .toDF("form", "root")
    )
    roots = materialize(
        edges.join(word_forms.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = materialize(
            lookup(roots, roots.toDF("root", "beyond"), "root", "form", "left")
        )
        if next_hops.filter(F.col("beyond").isNotNull()).isEmpty():
            return roots
        roots = next_hops.select("form", F.coalesce("beyond", "root").alias("root"))
