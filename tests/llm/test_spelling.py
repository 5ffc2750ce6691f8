import math
import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlens.llm import spelling, variable_grams
from faultlens.llm.variable_grams import GramDictionary, GramIndex, to_code_point_matrix
from faultlens.session import materialize, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_columns_named,
)
from tests.support import assert_same_rows, collect_rows

SYMBOLS = f"ab{variable_grams.BEFORE}{variable_grams.AFTER}"
DICTIONARIES = st.lists(st.text(SYMBOLS, min_size=2, max_size=4), max_size=60).map(
    lambda grams: GramDictionary(
        [gram[:end] for gram in grams for end in range(2, len(gram) + 1)]
    )
)


def are_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    if len(longer) - len(shorter) > 1:
        return False
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def make_vocabulary_df(spark, counts: dict[str, int]):
    return materialize(
        create_small_df(spark, counts.items(), "word string, n long").repartition(3)
    )


def build_gram_index(
    dictionary: GramDictionary, words: list[str], length: int
) -> GramIndex:
    matrices = (
        to_code_point_matrix([w for w in words if len(w) == n], n)
        for n in (length - 1, length)
    )
    return GramIndex(dictionary, *matrices, np.zeros(len(words), np.int64))


@given(DICTIONARIES, st.integers(1, 7))
def test_index_finds_exactly_the_pairs_one_edit_apart_for_any_dictionary(
    dictionary, length
):
    words = [
        "".join(word) for n in (length - 1, length) for word in product("ab", repeat=n)
    ]
    batches = build_gram_index(dictionary, words, length).near_pairs()
    actual = sorted(
        (words[right], words[left])
        for batch in batches
        for left, right, _ in zip(*batch)
    )
    candidate_pairs = (
        pair for pair in combinations(words, 2) if len(pair[1]) == length
    )
    assert actual == sorted(
        pair for pair in candidate_pairs if are_one_edit_apart(*pair)
    )


@given(DICTIONARIES, st.text("ab", min_size=1, max_size=12))
def test_grams_lost_to_single_edit_stay_within_per_word_bound(dictionary, word):
    def count_grams(text: str) -> tuple[Counter, int]:
        hashes, gram_mask, max_affected = dictionary.decompose(
            to_code_point_matrix([text], len(text))
        )
        return Counter(hashes[gram_mask].tolist()), max_affected[0]

    gram_counts, bound = count_grams(word)
    for pos, replacement in product(range(len(word)), ("", "a", "b")):
        assert (
            (
                gram_counts - count_grams(word[:pos] + replacement + word[pos + 1 :])[0]
            ).total()
            <= bound
            < gram_counts.total()
        )


def test_only_frequent_grams_are_extended_and_increase_bound(spark):
    counts = {f"{a}{b}tion": 1 for a, b in product("bcdfghjklm", repeat=2)}
    dictionary = GramDictionary.fit(make_vocabulary_df(spark, counts))
    common_bound, rare_bound = dictionary.decompose(
        to_code_point_matrix(["xytion", "uvwxyz"], 6)
    ).affected
    assert common_bound > rare_bound == variable_grams.SHORTEST


def test_dictionary_has_bounded_size_and_shortens_posting_lists(spark):
    counts = Counter(
        word for word in extract_words(generate_prose(1, 60_000)) if len(word) == 8
    )
    dictionary = GramDictionary.fit(
        make_vocabulary_df(spark, counts), frequent_share=1 / 2_000
    )
    variable_index, fixed_index = (
        build_gram_index(gram_dict, list(counts), 8)
        for gram_dict in (dictionary, GramDictionary([]))
    )
    variable_postings, fixed_postings = (
        index._sizes[index._grams.kept].sum() for index in (variable_index, fixed_index)
    )
    n_candidates = sum(len(batch) for batch, _ in variable_index.candidates())
    n_pairs = math.comb(len(counts), 2)
    assert 0 < dictionary.size < 3 * 2_000
    assert variable_postings < fixed_postings / 2 and n_candidates < n_pairs / 50


@pytest.mark.parametrize("symbols_per_block", [spelling.SYMBOLS_PER_BLOCK, 100])
def test_groups_match_brute_force_regardless_of_block_size(spark, symbols_per_block):
    rng = random.Random(1)
    words = ["".join(rng.choices("abé🙂", k=rng.randint(0, 6))) for _ in range(900)]
    counts = {word: 2 ** rng.randint(0, 9) for word in words}
    variants_df = spelling.group_variants(
        make_vocabulary_df(spark, counts), symbols_per_block=symbols_per_block
    )
    assert_same_rows(collect_rows(variants_df), brute_force_corrections(counts))


def test_splits_words_with_long_common_prefix_across_blocks(spark):
    counts = {
        "thesamebeginning" + "".join(suffix): 1
        for suffix in product("abcdefgh", repeat=4)
    }
    blocks_df, n_symbols = spelling._assign_blocks(
        make_vocabulary_df(spark, counts), symbols_per_block=2_000
    )
    sizes = [
        size
        for _, size in collect_rows(blocks_df.groupBy("block").agg(F.sum("length")))
    ]
    assert max(sizes) <= 2_000 and sum(sizes) == n_symbols < 12 * 20 * len(counts)


def test_long_correction_chain_resolves_to_single_root(spark, without_broadcast):
    counts = {"a" * n: 2**n for n in range(5, 25)}
    assert {
        row.root
        for row in spelling.group_variants(make_vocabulary_df(spark, counts)).collect()
    } == {"a" * 24}


def test_handles_edge_case_texts_ties_and_threshold_boundaries(spark):
    # The misspellings are synthetic test data.
    spelling_counts = {
        "Colour": 6,
        "colors": 6,
        "color": 3,
        "colours": 4,
        "ÉCOLE": 3,
        "école": 6,
        "twice": 2,
    }
    long_word = "ab" * 3_000
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(f"{word}, " * n for word, n in spelling_counts.items()),
        f"{long_word[1:]} " * 6,
    ]
    rows = [(n % 5 or None, text) for n, text in enumerate(texts)]
    docs_df = with_columns_named(
        make_documents_df(spark, rows), "word", "n", "block", "a.b"
    )
    counts = Counter(
        word for text in texts for word in extract_words(text) if len(word) >= 5
    )
    actual = collect_rows(spelling.find_spelling_variants(docs_df))
    assert_same_rows(
        actual,
        brute_force_corrections({word: n for word, n in counts.items() if n >= 3}),
    )
    corrections = {word: correction for word, correction, *_ in actual if correction}
    assert corrections == {
        "color": "colors",
        "École": "école",
        long_word: long_word[1:],
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert spelling.find_spelling_variants(make_documents_df(spark, rows)).isEmpty()
