"""Text features for the quality ranker. No feature depends on a language or a word list."""

import string

import numpy as np
import pyarrow as pa

from faultlens.llm.batches import ragged_indices, to_utf8_bytes
from faultlens.llm.words import TokenizedTexts, build_shingle_sets, tokenize

# Byte classes. All other ASCII symbols and control characters form one additional class.
BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    bytes(range(0x80, 0x100)),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
N_KINDS = len(BYTE_KINDS) + 1
BYTE_TO_KIND = bytes(
    next(
        (kind for kind, members in enumerate(BYTE_KINDS) if byte in members),
        len(BYTE_KINDS),
    )
    for byte in range(256)
)
WORD_LENGTHS = 24
WORD_BUCKETS = 128
REPEAT_WIDTHS = (1, 2, 4)
# Divisor that puts the log word count on the same scale as the frequency features.
LOG_LENGTH_SCALE = 16

N_FEATURES = N_KINDS**2 + WORD_LENGTHS + WORD_BUCKETS + len(REPEAT_WIDTHS) + 3


def text_features(texts: pa.Array) -> np.ndarray:
    """Extract a row of ``N_FEATURES`` values from each full text, treating null as empty.

    The features are the distributions of byte-class bigrams, word lengths and hashed words; the
    fractions of repeated words, repeated shingles and consecutive duplicate words; the log word
    count; and a flag for texts with no words.
    """
    encoded = to_utf8_bytes(texts)
    words = tokenize(encoded)
    kinds = np.frombuffer(b"".join(encoded).translate(BYTE_TO_KIND), np.uint8)
    n_bytes = np.array([len(text) for text in encoded], np.int64)
    prev_kinds = np.roll(kinds, 1)
    prev_kinds[(np.cumsum(n_bytes) - n_bytes)[n_bytes > 0]] = BYTE_TO_KIND[ord("\n")]
    return np.column_stack(
        [
            _sqrt_frequencies(prev_kinds * N_KINDS + kinds, N_KINDS**2, n_bytes),
            _sqrt_frequencies(
                np.minimum(words.n_bytes, WORD_LENGTHS) - 1, WORD_LENGTHS, words.counts
            ),
            _sqrt_frequencies(
                (words.hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS, words.counts
            ),
            *(_repeated_shingle_ratio(words, width) for width in REPEAT_WIDTHS),
            _adjacent_repeat_ratio(words),
            np.log1p(words.counts) / LOG_LENGTH_SCALE,
            words.counts == 0,
        ]
    )


def _sqrt_frequencies(
    values: np.ndarray, n_values: int, counts: np.ndarray
) -> np.ndarray:
    """Return the square root of each value's relative frequency per text, to stabilise variance."""
    bin_idx = np.repeat(np.arange(len(counts)) * n_values, counts) + values
    histogram = np.bincount(bin_idx, minlength=len(counts) * n_values).reshape(
        -1, n_values
    )
    return np.sqrt(histogram / np.maximum(counts, 1)[:, None])


def _repeated_shingle_ratio(words: TokenizedTexts, width: int) -> np.ndarray:
    n_shingles = np.maximum(words.counts - width + 1, 1)
    return 1 - np.maximum(build_shingle_sets(words, width).sizes, 1) / n_shingles


def _adjacent_repeat_ratio(words: TokenizedTexts) -> np.ndarray:
    text_idx, word_idx = ragged_indices(words.counts)
    is_repeat = (word_idx > 0) & (words.hashes == np.roll(words.hashes, 1))
    return np.bincount(text_idx[is_repeat], minlength=len(words.counts)) / np.maximum(
        words.counts, 1
    )
