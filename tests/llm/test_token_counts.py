import struct

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from faultlens.llm import queries, token_counts
from faultlens.llm.token_counts import (
    PieceFinder,
    PrefixTrie,
    UnigramVocabulary,
    with_token_counts,
)
from faultlens.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_columns_named,
)
from tests.support import assert_same_rows, collect_rows

TINY_VOCABULARY = UnigramVocabulary(
    {"a": -1.1, "b": -2.3, "ab": -2.9, "bab": -3.7, "aaaa": -4.1}, True, b""
)
# Field values of the SentencePiece model format.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM_WITH_BYTE_FALLBACK = b"\x12\x05\x18\x01\x98\x02\x01"
KEEP_EXTRA_SPACES = b"\x1a\x02\x20\x00"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load(tokenizer_file(queries.UNIGRAM_FILE))


@pytest.fixture(scope="module")
def unigram_model(vocabulary) -> bytes:
    return build_unigram_model(vocabulary.scores)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize the pieces and their scores as a SentencePiece unigram model."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        fields = bytes(
            [
                10,
                len(text_bytes),
                *text_bytes,
                21,
                *struct.pack("<f", score),
                24,
                piece_type,
            ]
        )
        return bytes([10, len(fields), *fields])

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{n:02X}>", 0, BYTE) for n in range(256)),
    ]
    pieces += [encode_piece(*item, NORMAL) for item in scores.items()]
    return b"".join([*pieces, UNIGRAM_WITH_BYTE_FALLBACK, KEEP_EXTRA_SPACES])


def segmentations(word: str) -> list[tuple[float, int]]:
    """Return (score, token count) for every segmentation into ``TINY_VOCABULARY`` pieces."""
    if not word:
        return [(0.0, 0)]
    return [
        (score + suffix_score, 1 + suffix_tokens)
        for piece, score in TINY_VOCABULARY.scores.items()
        if word.startswith(piece)
        for suffix_score, suffix_tokens in segmentations(word[len(piece) :])
    ]


@given(st.lists(st.text("ab", max_size=10)))
def test_terminal_nodes_store_best_segmentation(words):
    trie = PrefixTrie(PieceFinder(TINY_VOCABULARY), words)
    for word, node in zip(words, trie.terminals, strict=True):
        assert (trie.score[node], trie.tokens[node]) == pytest.approx(
            max(segmentations(word))
        )
    assert len(set(trie.nodes)) == len(
        {w[:end] for w in words for end in range(len(w) + 1)}
    )


@given(st.lists(st.text("abé", max_size=30)))
def test_scores_do_not_depend_on_shared_depth(words):
    def compute_terminal_scores() -> list[tuple]:
        trie = PrefixTrie(PieceFinder(TINY_VOCABULARY), words)
        return list(zip(trie.score[trie.terminals], trie.tokens[trie.terminals]))

    expected = compute_terminal_scores()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "SHARED_DEPTH", 2)
        patch.setattr(token_counts, "DEEP_NODES_AT_ONCE", 7)
        assert compute_terminal_scores() == expected


@pytest.mark.parametrize("byte_fallback, expected", [(True, 7), (False, 3)])
def test_unknown_character_token_count_depends_on_byte_fallback(
    byte_fallback, expected
):
    trie = PrefixTrie(
        PieceFinder(UnigramVocabulary(TINY_VOCABULARY.scores, byte_fallback, b"")),
        ["é🙂ab"],
    )
    assert trie.tokens[trie.terminals].tolist() == [expected]


def test_token_counts_match_sentencepiece(spark, sample_dir, unigram_model):
    tokenizer = SentencePieceProcessor(model_proto=unigram_model)
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    counts_df = queries.unigram_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        collect_rows(counts_df),
        [(doc_id, len(tokenizer.encode(text))) for doc_id, text in rows],
    )


@pytest.mark.parametrize("added", [{}, {"▁if▁x": -1.0, ":\n▁▁": -1.0}])
def test_uses_indentation_and_multiword_pieces(spark, vocabulary, tmp_path, added):
    (tmp_path / "unigram.model").write_bytes(
        build_unigram_model(vocabulary.scores | added)
    )
    tokenizer = SentencePieceProcessor(str(tmp_path / "unigram.model"))
    texts = [
        f"{' ' * (n % 3)}if x:\n{' ' * n}return  y{' ' * (n % 5)}\n" for n in range(40)
    ]
    loaded_vocabulary = UnigramVocabulary.load(tmp_path / "unigram.model")
    counts_df = with_token_counts(
        make_documents_df(spark, enumerate(texts)), loaded_vocabulary
    ).select("text", "n_tokens")
    assert_same_rows(
        collect_rows(counts_df), [(text, len(tokenizer.encode(text))) for text in texts]
    )
    assert len(tokenizer.encode(texts[-1])) < 15


def test_counts_all_tokens_in_edge_case_rows(spark, vocabulary, unigram_model):
    tokenizer = SentencePieceProcessor(model_proto=unigram_model)
    text = generate_prose(1, 500)
    rows = [
        (n % 3 or None, t, len(tokenizer.encode(t or "")))
        for n, t in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows.append((7, " ".join([text] * 1_000), 1_000 * len(tokenizer.encode(text))))
    docs_df = with_columns_named(
        make_documents_df(spark, rows, "expected long"), "_counts", "n_tokens"
    )
    counts_df = with_token_counts(docs_df, vocabulary)
    assert counts_df.filter(
        "n_tokens = expected AND _counts = '_counts'"
    ).count() == len(rows)
    assert with_token_counts(make_documents_df(spark, []), vocabulary).isEmpty()


def test_loading_unigram_model_preserves_scores(tmp_path, vocabulary, unigram_model):
    (tmp_path / "unigram.model").write_bytes(unigram_model)
    scores = UnigramVocabulary.load(tmp_path / "unigram.model").scores
    assert scores["▁the"] == pytest.approx(vocabulary.scores["▁the"])
