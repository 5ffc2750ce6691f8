"""Vectorized byte-pair encoding (BPE) merges for batches of words.

Each short word is a row in two contiguous arrays: its token ids and the merge rank of each adjacent
pair. An iteration merges the lowest-ranked pair in every row and recomputes the two neighbouring
ranks. This shortens the rows by one token, so words of the next length can be added to the batch.
The lowest rank always merges first, with ties broken by leftmost position.
"""

import heapq
from array import array

import numpy as np
import pandas as pd

from faultlens.llm.batches import to_code_points

NO_MERGE = 1 << 29
NO_PART = -1
# Scanning is quadratic in word length, so longer words use a heap.
SHORT_WORD_LENGTH = 128


class Merges:
    """BPE merge rules from the ``model`` section of a ``tokenizer.json`` file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        # No token starts with the last character, so it is a sentinel for all higher code points.
        chars = [chr(code) for code in range(ord(max(vocabulary)[0]) + 2)]
        self._inner_letter, self._last_letter = (
            np.array(
                [vocabulary.get(char + suffix, NO_PART) for char in chars], np.int32
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank = {
            _pack_pair(vocabulary[a], vocabulary[b]): n
            for n, (a, b) in enumerate(pairs)
        }
        self._pairs = pd.Index(np.fromiter(self._rank, np.int64))
        self._pair_ranks = np.array([*self._rank.values(), NO_MERGE], np.int32)
        self._merged = np.array(
            [*(vocabulary[a + b] for a, b in pairs), NO_PART], np.int32
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words as a flat array of token ids and ``len(words) + 1`` offsets.

        Out-of-vocabulary characters are dropped.
        """
        code_points = to_code_points("".join(words))
        offsets = np.cumsum([0, *map(len, words)])
        ids = self._inner_letter.take(code_points, mode="clip")
        last_idx = offsets[1:] - 1
        ids[last_idx] = self._last_letter.take(code_points[last_idx], mode="clip")
        ids, offsets = _remove_gaps(ids, offsets)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_LENGTH
        merged = self.by_scan(ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens = self.by_heap(ids[start : start + length].tolist())
            merged[start : start + len(tokens)] = tokens
        return _remove_gaps(merged, offsets)

    def by_scan(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges to each word range in ``ids``, right-padding the range with ``NO_PART``."""
        merged = np.full_like(ids, NO_PART)
        max_length = lengths.max(initial=0)
        tokens, ranks = (
            np.empty((0, max_length + padding), np.int32) for padding in (2, 1)
        )
        offsets = starts[:0]
        for length in range(max_length, 0, -1):
            if len(new_starts := starts[lengths == length]):
                # Pad both ends so that every token has two neighbours.
                batch = np.full((len(new_starts), length + 2), NO_PART, np.int32)
                batch[:, 1:-1] = ids[new_starts[:, None] + np.arange(length)]
                offsets = np.concatenate([offsets, new_starts])
                tokens = np.vstack([tokens, batch])
                ranks = np.vstack(
                    [ranks, self._ranks_between(batch[:, :-1], batch[:, 1:])]
                )
            rows = np.arange(len(offsets))
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[rows, merge_pos]
            done = min_ranks == NO_MERGE
            merged[offsets[done, None] + np.arange(length)] = tokens[done, 1:-1]

            tokens[rows, merge_pos + 1] = self._merged.take(min_ranks, mode="clip")
            keep_mask = np.ones(tokens.shape, bool)
            keep_mask[rows, merge_pos] = keep_mask[done] = False
            tokens = tokens[keep_mask].reshape(-1, length + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, length)
            offsets = offsets[~done]
            cols = merge_pos[~done] - [[1], [0]]
            rows = np.arange(len(offsets))
            ranks[rows, cols] = self._ranks_between(
                tokens[rows, cols], tokens[rows, cols + 1]
            )
        return merged

    def by_heap(self, word: list[int]) -> list[int]:
        """Apply merges to one word using a linked list and a heap of packed (rank, position)."""
        tokens = [NO_PART, *word, NO_PART]
        size = len(word) + 2
        merged_ids = self._merged.data
        prev = array("q", range(-1, size))
        nxt = array("q", range(1, size + 1))

        def heap_entry(pos: int) -> int:
            return (
                self._rank.get(_pack_pair(tokens[pos], tokens[nxt[pos]]), NO_MERGE)
                * size
                + pos
            )

        heap = sorted(map(heap_entry, range(size - 1)))
        while (entry := heapq.heappop(heap)) < NO_MERGE * size:
            rank, pos = divmod(entry, size)
            if entry == heap_entry(pos):
                right_pos = nxt[pos]
                tokens[pos], tokens[right_pos] = merged_ids[rank], NO_PART
                nxt[pos], prev[nxt[right_pos]] = nxt[right_pos], pos
                for neighbour in (prev[pos], pos):
                    heapq.heappush(heap, heap_entry(neighbour))
        return [token for token in tokens if token != NO_PART]

    def _ranks_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs get index -1, which holds ``NO_MERGE``."""
        indices = self._pairs.get_indexer(
            _pack_pair(left.astype(np.int64), right).ravel()
        )
        return self._pair_ranks[indices].reshape(left.shape)


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids into one integer, which is negative if either is ``NO_PART``."""
    return left << 32 | right


def _remove_gaps(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    valid_idx = np.flatnonzero(ids != NO_PART)
    return ids[valid_idx], np.searchsorted(valid_idx, offsets)
