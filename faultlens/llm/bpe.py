"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Normalization and pre-tokenization follow the file's configuration. Uncached words in a batch of
texts are encoded together using the rank arrays in ``merges``. Each task caches its encoded spans,
and no shuffle is needed.
"""

import json
import re
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultlens.llm.batches import to_list_array, make_text_udf, to_utf8_bytes
from faultlens.llm.merges import Merges
from faultlens.llm.pre_tokens import flatten_steps, make_word_splitter
from faultlens.session import ship_library

# The span cache is cleared once the total length of its spans exceeds this limit.
MAX_CACHED_CHARS = 4_000_000
SPANS_PER_BATCH = 1 << 14
# Matches leading whitespace plus a run of non-whitespace, so no word crosses a span boundary. Only
# Python treats the four information separators (0x1C-0x1F) as whitespace.
SPAN = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|\s+")
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# These steps treat the start or end of a text specially, so they cannot be applied per span.
BOUNDARY_SENSITIVE_STEPS = ("Prepend", "Strip", "Metaspace")


class Codec:
    """In-process BPE encoder and decoder. Ids are packed as little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _check_supported(config)
        self.merges = Merges(config["model"])
        self._decoder = tokenizer.decoder
        self._added = {
            t["content"]: t["id"].to_bytes(4, "little") for t in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
        )
        self._split = make_word_splitter(tokenizer, config)
        self._forget()

    def encode(self, texts: list[str]) -> list[bytes]:
        if self._known_characters > MAX_CACHED_CHARS:
            self._forget()
        spans_per_text = list(map(self._spans, texts))
        uncached = list(set().union(*spans_per_text).difference(self._known))
        for start in range(0, len(uncached), SPANS_PER_BATCH):
            self._learn(uncached[start : start + SPANS_PER_BATCH])
        return [
            b"".join(map(self._known.__getitem__, spans)) for spans in spans_per_text
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(-1))
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        row_idx = pc.list_parent_indices(id_lists).filter(tokens.is_valid())
        token_lists = to_list_array(
            tokens.drop_null(), np.bincount(row_idx, minlength=len(id_lists))
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row) for row in token_lists.to_pylist()], pa.string()
        )

    def _spans(self, text: str) -> list[str]:
        """Split text into spans. Each added token is a separate span and is always cached."""
        spans = []
        for i, part in enumerate(self._added_pattern.split(text)):
            spans += [part] if i % 2 else SPAN.findall(part)
        return spans

    def _learn(self, spans: list[str]) -> None:
        spans, words, span_ends = self._split(spans)
        ids, word_offsets = self.merges.encode(words)
        packed = ids.astype("<u4").tobytes()
        span_offsets = word_offsets[[0, *span_ends]]
        encoded_spans = [
            packed[start:end] for start, end in pairwise((4 * span_offsets).tolist())
        ]
        self._known.update(zip(spans, encoded_spans))
        self._known_characters += sum(map(len, spans))

    def _forget(self) -> None:
        self._known, self._known_characters = dict(self._added), 0


class BpeTokenizer:
    """Column functions that match the output of the ``tokenizers`` library for the same file.

    Equivalent to ``encode(text, add_special_tokens=False)`` without truncation or padding, and
    ``decode(ids, skip_special_tokens=False)``. Null texts and lists are treated as empty, and
    out-of-vocabulary ids are skipped when decoding. Rows are processed independently.
    """

    def __init__(self, spark: SparkSession, path: Path | str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(tokenizer_json))
        ship_library(spark)
        self._spark = spark
        self._in_task = _TaskEncoder(spark.sparkContext.broadcast(tokenizer_json))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        return make_text_udf(self._spark, self._in_task.encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text."""
        task_encoder = self._in_task

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return task_encoder.codec.decode(id_lists)

        return decode(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded_text``.

        With ``packed``, the ids are binary: little-endian 32-bit integers, as trainers expect.
        """
        schema = (
            f"token_ids {'binary' if packed else 'array<int>'}, decoded_text string"
        )
        return make_text_udf(
            self._spark, partial(self._in_task.round_trip, packed), schema
        )(text)


class _TaskEncoder:
    """Encodes a task's texts with a single codec, which is freed when the task ends."""

    def __init__(self, broadcast_json: Broadcast):
        self._definition = broadcast_json

    @cached_property
    def codec(self) -> Codec:
        return Codec(self._definition.value)

    def encode(self, texts: pa.Array) -> pa.Array:
        return _as_id_lists(self._packed_ids(texts))

    def round_trip(self, packed: bool, texts: pa.Array) -> pa.Array:
        encoded = self._packed_ids(texts)
        id_lists = _as_id_lists(encoded)
        fields = (
            pa.array(encoded, pa.binary()) if packed else id_lists
        ), self.codec.decode(id_lists)
        return pa.StructArray.from_arrays(fields, ["token_ids", "decoded_text"])

    def _packed_ids(self, texts: pa.Array) -> list[bytes]:
        return self.codec.encode(
            [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    steps = flatten_steps(config["normalizer"]) + flatten_steps(config["pre_tokenizer"])
    if model["type"] != "BPE" or not any(step["type"] == "ByteLevel" for step in steps):
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in added_tokens)
    ]
    unsupported += [
        s["type"]
        for s in steps
        if s["type"] in BOUNDARY_SENSITIVE_STEPS or s.get("add_prefix_space")
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


def _as_id_lists(encoded: list[bytes]) -> pa.Array:
    return to_list_array(
        np.frombuffer(b"".join(encoded), "<i4"), [len(ids) // 4 for ids in encoded]
    )
