import gc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from faultlens.llm import line_dedup
from faultlens.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_columns_named,
)
from tests.support import assert_same_rows, final_plan, collect_rows


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line: dict[str, set[int]] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).update({doc_id} - {None})
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }

    def clean_document(doc_id: int, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return [clean_document(*row) for row in rows]


def make_corpus() -> list[tuple]:
    rng = np.random.default_rng(1)
    lines = [generate_prose(n, 9) for n in range(150)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "🙂" * 39,
        "",
    ]
    lines += [f"\t {line.upper()} \r" for line in lines[:20]]
    texts = ["\n".join([lines[0], *rng.choice(lines, 6)]) for _ in range(130)]
    texts += [*EDGE_CASE_TEXTS, lines[0], "\n".join(lines * 200)]
    rows = list(enumerate(texts, start=-5))
    return [*rows, *rows[:3], (None, texts[0]), *[(900, "x" * 50)] * 5, (901, "x" * 50)]


@pytest.mark.parametrize("count", [0, 1, 2, 100, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_indices(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert perfect_hash.numbers(keys + 1).max(initial=-1) < max(count, 1)
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1, 2], [3, 4], [1, 2]]))


def test_probing_many_shards_matches_brute_force(spark):
    extra_cols = ("_row", "_cleaned", "shard", "high", "a.b")
    docs_df = with_columns_named(make_documents_df(spark, make_corpus()), *extra_cols)
    index = line_dedup.build_index(
        docs_df, min_length=40, min_documents=2, keys_per_shard=20
    )
    cleaned_df = line_dedup.clean_documents(docs_df, index, min_documents=5)
    assert index.n_shards > 5
    assert_same_rows(
        collect_rows(cleaned_df),
        [(*r[:2], *extra_cols, *r[2:]) for r in brute_force_dedup(make_corpus())],
    )


def test_indexes_only_removable_lines(spark):
    rows = [
        (n, f"{generate_prose(n, 20)}\n{generate_prose(100 + n // 4, 20)}\n{'x' * 50}")
        for n in range(40)
    ]
    index = line_dedup.build_index(make_documents_df(spark, rows))
    assert index.n_keys == 1
    with pytest.raises(ValueError, match="at least 5"):
        line_dedup.clean_documents(
            make_documents_df(spark, rows), index, min_documents=4
        )


@pytest.mark.parametrize("mounted", [True, False])
def test_shard_cache_is_bounded_and_does_not_affect_results(
    spark, monkeypatch, mounted
):
    index = line_dedup.build_index(
        make_documents_df(spark, make_corpus()), keys_per_shard=2
    )
    monkeypatch.setattr(line_dedup, "LOT_BYTES", 10_000)
    monkeypatch.setattr(line_dedup, "MAPPED_SHARDS", 3)
    monkeypatch.setattr(line_dedup, "LOADED_BYTES", 3 * max(index.shard_bytes.values()))
    if not mounted:
        local_fs, path = line_dedup.open_store(index.folder)
        remote_store = fs.SubTreeFileSystem("/", local_fs), path.lstrip("/")
        monkeypatch.setattr(line_dedup, "open_store", lambda folder: remote_store)
    gc.collect()
    load_shard = index.open()
    baseline_bytes = pa.total_allocated_bytes()
    shards = [load_shard(shard_id) for shard_id in index.shard_bytes]
    assert len(shards) > 20 and load_shard.cache_info().currsize == 3
    assert (pa.total_allocated_bytes() == baseline_bytes) == mounted

    batches = (
        [pa.array([n], pa.int64()), pa.array([t], pa.string())]
        for n, t in make_corpus()
    )
    cleaned = pa.concat_arrays(line_dedup._clean_batches(batches, index, 5)).to_pylist()
    assert [tuple(row.values()) for row in cleaned] == [
        row[1:] for row in brute_force_dedup(make_corpus())
    ]


def test_remove_boilerplate_drops_blank_documents_and_evaluates_udf_once(spark):
    docs_df = with_columns_named(
        make_documents_df(spark, make_corpus()), "_cleaned", "n_lines"
    )
    cleaned_df = line_dedup.remove_boilerplate(docs_df)
    non_blank_rows = [
        row[:2]
        for row in brute_force_dedup(make_corpus())
        if (row[1] or "").encode().split()
    ]
    assert_same_rows(
        collect_rows(cleaned_df),
        [(*row, "_cleaned", "n_lines") for row in non_blank_rows],
    )
    assert final_plan(cleaned_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "x" * 50)]])
def test_corpus_without_duplicate_lines_is_unchanged(spark, rows):
    cleaned_df = line_dedup.remove_repeated_lines(make_documents_df(spark, rows))
    assert_same_rows(collect_rows(cleaned_df), [(*row, 1, 0) for row in rows])


def test_texts_are_neither_joined_nor_shuffled(spark, sample_dir, without_broadcast):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = final_plan(line_dedup.remove_repeated_lines(docs_df))
    assert "Join" not in plan and "Exchange" not in plan
