import pytest

from faultlens.llm import frames
from faultlens.session import materialize
from tests.llm.corpus import make_documents_df, generate_prose, with_columns_named
from tests.support import assert_same_rows, collect_rows, get_shuffle_metrics


@pytest.mark.parametrize("broadcast_bytes, most_shuffled", [(1 << 20, 0), (-1, 150)])
def test_exclude_documents_limits_shuffle_and_preserves_columns(
    spark, without_broadcast, monkeypatch, broadcast_bytes, most_shuffled
):
    monkeypatch.setattr(frames, "ID_BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, generate_prose(n, 20)) for n in [*range(2_000), 0, 1]] + [
        (None, "no id"),
        (2_001, None),
    ]
    extra_cols = ("_word", "_bits", "a.b", "c`d")
    docs_df = materialize(
        with_columns_named(
            make_documents_df(spark, rows).select("text", "doc_id"), *extra_cols
        )
    )
    result_df = frames.exclude_documents(
        docs_df, spark.range(0, 2_000, 20).toDF("doc_id")
    )
    expected = [
        (text, doc_id, *extra_cols)
        for doc_id, text in rows
        if doc_id is None or doc_id % 20
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert (
        sum(s.rows for s in get_shuffle_metrics(result_df) if "text" in s.columns)
        <= most_shuffled
    )
