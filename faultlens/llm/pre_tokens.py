"""Text normalisation and pre-tokenization as configured in a ``tokenizer.json`` file."""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Latin letters and common symbols. They behave the same across Unicode versions and regex
# engines, and are unchanged by NFC.
LATIN_END = 0x250
LATIN = re.compile(rf"[\t\n\r -~\xa1-{chr(LATIN_END - 1)}]*")
# A whitespace character that ``LATIN`` excludes, so it is a safe delimiter between texts.
TEXT_END = "\v"


class SplitTexts(NamedTuple):
    """Texts, a flat list of their words, and each text's end offset in that list."""

    texts: list[str]
    words: list[str]
    ends: list[int]


def make_word_splitter(
    tokenizer: Tokenizer, config: dict
) -> Callable[[list[str]], SplitTexts]:
    """Build a function that splits distinct texts into words in the vocabulary's byte alphabet.

    Calls to the ``tokenizers`` library are slow, so Latin texts use a batched Python fast path when
    the config is simple enough, and come first in the result. Other texts go through the library.
    """
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer
    fast_path = _compile_latin_splitter(config)

    def split(texts: list[str]) -> SplitTexts:
        result = (fast_path and fast_path(texts)) or SplitTexts([], [], [])
        for text in set(texts).difference(result.texts):
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            result.texts.append(text)
            result.words.extend(
                word for word, _ in splitter.pre_tokenize_str(normalized)
            )
            result.ends.append(len(result.words))
        return result

    return split


def flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer config into a list of individual steps."""
    if config is None or config["type"] != "Sequence":
        return [config] if config else []
    children = config.get("normalizers", []) + config.get("pretokenizers", [])
    return [step for child in children for step in flatten_steps(child)]


def _compile_latin_splitter(
    config: dict,
) -> Callable[[list[str]], SplitTexts | None] | None:
    """Build a splitter for texts matching ``LATIN``, or return None if a step is unsupported.

    The splitter itself returns None if a word match consumes the delimiter between two texts.
    """
    normalizers = []
    for step in flatten_steps(config["normalizer"]):
        match step:
            case {"type": "Lowercase"}:
                normalizers.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                normalizers.append(
                    partial(re.compile(r"[\t\n\r ]{2,}|[\t\n\r]").sub, " ")
                )
            case {"type": step_type} if step_type != "NFC":
                return None
    match flatten_steps(config["pre_tokenizer"]):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ] if not regex.compile(pattern).groups:
            find_words = regex.compile(f"{TEXT_END}|({pattern})").findall
        case _:
            return None
    to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    chars = "".join(map(chr, range(LATIN_END)))
    byte_table = {ord(char): to_bytes(char)[0][0] for char in chars + chars.lower()}
    byte_table[ord(TEXT_END)] = TEXT_END

    def split(texts: list[str]) -> SplitTexts | None:
        latin_texts = list(filter(LATIN.fullmatch, texts))
        joined = TEXT_END.join([*latin_texts, ""])
        for normalize in normalizers:
            joined = normalize(joined)
        matches = find_words(joined, concurrent=False)
        delimiters = np.flatnonzero(np.fromiter(map(len, matches), np.int64) == 0)
        if len(delimiters) != len(latin_texts):
            return None
        words = TEXT_END.join(matches).translate(byte_table).split()
        return SplitTexts(
            latin_texts, words, (delimiters - np.arange(len(delimiters))).tolist()
        )

    return split
