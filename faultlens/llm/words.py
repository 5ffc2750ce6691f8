"""Vectorized tokenization and word shingling for batches of texts, using 64-bit hashes."""

from typing import NamedTuple

import numpy as np

from faultlens.llm.batches import ragged_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

FIRST_BYTES_MASK = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened token hashes and byte lengths; ``counts`` holds the token count per text."""

    hashes: np.ndarray
    n_bytes: np.ndarray
    counts: np.ndarray


class ShingleSets(NamedTuple):
    """Flattened shingle hashes, sorted and deduplicated per text, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def tokenize(texts: list[bytes]) -> TokenizedTexts:
    """Split UTF-8 texts on ASCII whitespace and hash the tokens, lowercasing only A-Z."""
    joined = b"\n".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    n_bytes = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return TokenizedTexts(_hash_ranges(joined, starts, n_bytes), n_bytes, counts)


def build_shingle_sets(tokens: TokenizedTexts, width: int) -> ShingleSets:
    """Build each text's set of ``width``-token shingles. A shorter, non-empty text yields one."""
    # Zero padding between texts completes the single shingle of a short text.
    padding = width - 1
    text_idx, token_idx = ragged_indices(tokens.counts)
    position = np.arange(len(text_idx)) + padding * text_idx
    padded = np.zeros(len(text_idx) + padding * len(tokens.counts), np.uint64)
    padded[position] = tokens.hashes
    rolling = padded[: len(padded) - padding]
    for step in range(1, width):
        rolling = (rolling ^ (rolling >> 29)) * GOLDEN_RATIO_64 + padded[
            step : step + len(rolling)
        ]
    is_start = token_idx < np.maximum(tokens.counts - padding, 1)[text_idx]
    return _deduplicate_shingles(
        mix64(rolling[position[is_start]]), text_idx[is_start], len(tokens.counts)
    )


def _hash_ranges(data: bytes, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Hash ranges of ``data`` in 8-byte chunks. At least 7 bytes must follow the last range."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_chunks = (n_bytes + 7) // 8
    range_idx, chunk_idx = ragged_indices(n_chunks)
    remaining = n_bytes[range_idx] - 8 * chunk_idx
    values = (
        windows[starts[range_idx] + 8 * chunk_idx]
        & FIRST_BYTES_MASK[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(mix64(values) + remaining.view(np.uint64) * GOLDEN_RATIO_64)
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
    )


def _deduplicate_shingles(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> ShingleSets:
    for text_hashes in np.split(
        hashes, np.searchsorted(text_idx, np.arange(1, n_texts))
    ):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return ShingleSets(
        hashes[is_first], np.bincount(text_idx[is_first], minlength=n_texts)
    )
