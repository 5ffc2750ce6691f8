"""Count tokens under a unigram vocabulary using dynamic programming over a trie of pre-tokens.

A pre-token's best (Viterbi) segmentation maximises the total score of its pieces. The best score of
a prefix depends only on that prefix, so it is stored in its trie node and computed once for all
pre-tokens that share it. A pre-token's terminal node holds its token count. Each slice of texts has
its own trie, built level by level, so no shuffle is needed.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faultlens.functions.shaping import unique_column_name
from faultlens.llm.batches import to_code_points, make_text_udf, to_utf8_bytes

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# Longer prefixes are rarely shared. They are scored the same way, but each gets its own node.
SHARED_DEPTH = 256
DEEP_NODES_AT_ONCE = 1 << 16
CODE_POINT_BITS = 21
NO_CHARACTER = (1 << CODE_POINT_BITS) - 1
# The lowest code points that need two, three and four bytes in UTF-8.
UTF8_STEPS = (0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log-probabilities, and the SentencePiece model used to normalise text."""

    scores: dict[str, float]
    byte_fallback: bool
    model: bytes

    @classmethod
    def load(cls, path: Path | str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model.

        BPE models store integer merge ranks instead of log-probabilities, so their pieces are
        assigned probabilities by Zipf's law, in vocabulary order.
        """
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = [processor.get_score(i) for i in piece_ids]
        if all(score.is_integer() for score in scores):
            weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(weights / weights.sum()).tolist()
        byte_fallback = any(processor.is_byte(i) for i in range(len(processor)))
        return cls(
            dict(zip(processor.id_to_piece(piece_ids), scores)), byte_fallback, model
        )


class Pieces(NamedTuple):
    """Piece matches, each spanning positions ``before`` (exclusive) to ``last`` (inclusive)."""

    last: np.ndarray
    before: np.ndarray
    score: np.ndarray
    tokens: np.ndarray


class PieceFinder:
    """Vectorised matcher that scans backwards to find the pieces ending at given positions."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_steps = UTF8_STEPS if vocabulary.byte_fallback else ()
        # Index every suffix of every piece so the search can stop at the first miss.
        suffixes = (
            piece[start:] for piece in vocabulary.scores for start in range(len(piece))
        )
        scores = dict.fromkeys(suffixes, -math.inf) | vocabulary.scores
        suffix_to_id = {suffix: i for i, suffix in enumerate(["", *scores], -1)}
        self._endings = pd.Index(
            [suffix_to_id[s[1:]] << CODE_POINT_BITS | ord(s[0]) for s in scores]
        )
        self._scores = np.array(list(scores.values()))

    def ending_at(self, code_points: np.ndarray, ends: np.ndarray) -> Iterator[Pieces]:
        """Yield the unknown-character fallback at each end, then matching pieces, shortest first."""
        n_bytes = 1 + np.searchsorted(self._byte_steps, code_points[ends], side="right")
        yield Pieces(ends, ends - 1, np.full(len(ends), self._unknown), n_bytes)
        suffix_ids, cursors = np.full(len(ends), -1), ends
        while len(ends):
            suffix_ids = self._endings.get_indexer(
                suffix_ids << CODE_POINT_BITS | code_points[cursors]
            )
            matched = np.flatnonzero(suffix_ids >= 0)
            suffix_ids = suffix_ids[matched]
            ends = ends[matched]
            cursors = cursors[matched] - 1
            yield Pieces(ends, cursors, self._scores[suffix_ids], np.ones_like(ends))


class PrefixTrie:
    """Trie holding the best ``score`` and its number of ``tokens`` for every pre-token prefix.

    The pre-tokens are concatenated, each preceded by a sentinel for the empty prefix. ``nodes``
    maps each position to its prefix's node, whose id is the first position with that prefix.
    ``terminals`` holds the terminal node of each pre-token.
    """

    def __init__(self, finder: PieceFinder, pre_tokens: list[str]):
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        roots = np.cumsum(lengths + 1) - lengths - 1
        self._finder = finder
        self._characters = to_code_points(" ".join(["", *pre_tokens]))
        size = len(self._characters)
        self.nodes = np.arange(size)
        self.tokens = np.zeros(size, np.int64)
        self.score = np.full(size, -math.inf)
        self._characters[roots], self.nodes[roots], self.score[roots] = (
            NO_CHARACTER,
            0,
            0.0,
        )
        positions, ends = roots, roots + lengths
        for _ in range(min(lengths.max(initial=0), SHARED_DEPTH)):
            has_next = positions < ends
            positions, ends = positions[has_next] + 1, ends[has_next]
            self._add_level(positions)
        tails = [
            np.arange(*span) + 1
            for span in zip(positions[positions < ends], ends[positions < ends])
        ]
        if tails:
            self._score_in_turn(np.concatenate(tails))
        self.terminals = self.nodes[roots + lengths]

    def _add_level(self, places: np.ndarray) -> None:
        """Create and score the nodes at one depth, breaking ties in favour of the longer last piece."""
        edges = self.nodes[places - 1] << CODE_POINT_BITS | self._characters[places]
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        self.nodes[places] = places[first_indices][inverse]
        for pieces in self._finder.ending_at(self._characters, places[first_indices]):
            prev_nodes = self.nodes[pieces.before]
            total_scores = self.score[prev_nodes] + pieces.score
            to_update = np.flatnonzero(total_scores >= self.score[pieces.last])
            self.score[pieces.last[to_update]] = total_scores[to_update]
            self.tokens[pieces.last[to_update]] = (
                self.tokens[prev_nodes[to_update]] + pieces.tokens[to_update]
            )

    def _score_in_turn(self, places: np.ndarray) -> None:
        """Score chains of nodes sequentially, since each node depends on the previous one."""
        score = self.score.data
        tokens = self.tokens.data
        nodes = self.nodes.data
        for batch in np.array_split(
            places, math.ceil(len(places) / DEEP_NODES_AT_ONCE)
        ):
            matches = self._finder.ending_at(self._characters, batch)
            pieces = Pieces(*map(np.concatenate, zip(*matches)))
            order = np.argsort(pieces.last, kind="stable")
            for node, prev_position, piece_score, n_tokens in zip(
                *(values[order].data for values in pieces)
            ):
                if (total_score := score[nodes[prev_position]] + piece_score) >= score[
                    node
                ]:
                    score[node], tokens[node] = (
                        total_score,
                        tokens[nodes[prev_position]] + n_tokens,
                    )


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``log_prob``, the length and score of each text's best segmentation.

    A pre-token is a run of spaces and the following word; texts are split only at boundaries that
    no piece can span. An out-of-vocabulary character counts as one token per UTF-8 byte if the
    vocabulary has byte fallback, and as a single token otherwise. Null and empty texts have no
    tokens. Each row is counted independently, regardless of its id.
    """
    spark = docs.sparkSession
    counts_col = unique_column_name(docs, "counts")
    counter = _TokenCounter(spark.sparkContext.broadcast(vocabulary))
    count_udf = make_text_udf(spark, counter, "n_tokens long, log_prob double")
    fields = {name: F.col(counts_col)[name] for name in ("n_tokens", "log_prob")}
    return (
        docs.withColumn(counts_col, count_udf("text"))
        .withColumns(fields)
        .drop(counts_col)
    )


class _TokenCounter:
    """Callable that counts tokens in batches of texts, preparing the vocabulary once per task."""

    def __init__(self, vocabulary: Broadcast):
        self._vocabulary = vocabulary

    @cached_property
    def _finder(self) -> PieceFinder:
        return PieceFinder(self._vocabulary.value)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._vocabulary.value.model)

    @cached_property
    def _joins_lines(self) -> bool:
        return any(
            "\n" in piece for piece in self._vocabulary.value.scores if len(piece) > 1
        )

    @cached_property
    def _joins_words(self) -> bool:
        word_boundary = re.compile(f"[^{WORD_START}]{WORD_START}")
        return any(map(word_boundary.search, self._vocabulary.value.scores))

    def _pre_tokens(self, texts: pa.Array) -> pa.Array:
        """Normalise texts and split them into pre-tokens.

        Normalised text contains no spaces, so a space is a safe delimiter. Newlines also become
        separate pre-tokens if no piece spans them. This leaves the counts unchanged and lets the
        adjacent words share trie nodes with all other words.
        """
        normalized = pa.array(
            [self._normalizer.normalize(text) for text in to_utf8_bytes(texts)],
            pa.string(),
        )
        if not self._joins_words:
            delimited = pc.replace_substring(normalized, WORD_START, f" {WORD_START}")
            normalized = pc.replace_substring(delimited, f"{WORD_START} ", WORD_START)
        if not self._joins_lines:
            normalized = pc.replace_substring(normalized, "\n", " \n ")
        return pc.split_pattern(normalized, " ")

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._pre_tokens(texts)
        encoded = pre_tokens.flatten().dictionary_encode()
        trie = PrefixTrie(self._finder, encoded.dictionary.to_pylist())
        text_indices = np.asarray(pc.list_parent_indices(pre_tokens))
        n_tokens, log_prob = (
            np.bincount(
                text_indices, values[trie.terminals][encoded.indices], len(texts)
            )
            for values in (trie.tokens, trie.score)
        )
        fields = [n_tokens.astype(np.int64), log_prob]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "log_prob"])
