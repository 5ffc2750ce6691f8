"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "ONE",
    "Ünïcödé ΟΔΟΣ İstanbul é 日本語のテキスト 🙂🙂",
    "no break em\u0085next\x1cseparator\x00nul",
    "it's 2,048 they'LL !!! <|endoftext|>x <|ENDOFTEXT|>",
    "  leading and trailing  \n\n",
    "ab" * 3_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pa re si to vu an el in or um".split()

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return (
            word.capitalize()
            if position % 9 == 0
            else f"{word}." if position % 9 == 8 else word
        )

    return " ".join(map(generate_word, range(n_words)))


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_ddl``."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_ddl]))
    return create_small_df(spark, rows, schema).repartition(3)


def with_columns_named(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its column name as the value."""
    return df.withColumns({name: F.lit(name) for name in names})


def connected_components(
    ids: Sequence[int], edges: set[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and smallest reachable id. Edges must be given in both directions."""
    roots = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if roots[b] < roots[a]]:
        for a, b in pending_edges:
            roots[a] = min(roots[a], roots[b])
    return {node: (sum(a == node for a, _ in edges), roots[node]) for node in ids}
