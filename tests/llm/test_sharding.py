import pytest
from pyspark.sql import functions as F

from faultlens.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_columns_named
from tests.support import assert_same_rows, final_plan, collect_rows


def split(
    rows: list[tuple], max_bytes: int, shard: int = 1, depth: int = 0
) -> list[tuple]:
    """Assign (doc_id, hash, bytes) rows to shards by extendible hashing, one bit at a time."""
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len({hash_value for _, hash_value, _ in rows}) == 1:
        return [(doc_id, shard, depth, total_bytes) for doc_id, _, _ in rows]
    buckets = [
        [row for row in rows if row[1] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    ]
    return [
        r
        for bit in (0, 1)
        for r in split(buckets[bit], max_bytes, 2 * shard + bit, depth + 1)
    ]


def expected_shards(docs_df, max_bytes: int) -> list[tuple]:
    hash_expr = "xxhash64(doc_id, if(doc_id IS NULL, text, NULL))"
    return split(
        collect_rows(
            docs_df.selectExpr("doc_id", hash_expr, "nvl(octet_length(text), 0)")
        ),
        max_bytes,
    )


@pytest.mark.parametrize("limit", [1, 2_000, 10**9])
def test_only_oversized_buckets_are_split(spark, limit):
    rows = [(n, "é" * (n % 90)) for n in range(100, 700)] + [(800, "x" * 50_000)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(900, "again")] * 500,
    ]
    docs_df = with_columns_named(
        make_documents_df(spark, rows), "_slot", "hash", "shard", "a.b"
    )
    sharded_df = sharding.with_shards(docs_df, limit)
    assert sharded_df.columns == [*docs_df.columns, "depth", "shard_bytes"]
    actual = collect_rows(sharded_df.select("doc_id", *sharding.SHARD_COLUMNS))
    assert_same_rows(actual, expected_shards(docs_df, limit))


def test_writes_one_file_per_shard_within_size_limit(
    spark, tmp_path, without_broadcast
):
    rows = [(n, "x" * (n % 50)) for n in range(400)]
    written_df = sharding.write_shards(
        make_documents_df(spark, rows), str(tmp_path / "shards"), 1_000
    )
    assert_same_rows(collect_rows(written_df.select("doc_id", "text")), rows)
    shard_sizes = dict(
        written_df.groupBy("shard").agg(F.sum(F.length("text"))).collect()
    )
    assert max(shard_sizes.values()) <= 1_000 and len(written_df.inputFiles()) == len(
        shard_sizes
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert sharding.write_shards(
        make_documents_df(spark, []), str(tmp_path / "shards"), 10
    ).isEmpty()


def test_shard_assignment_avoids_python_udfs_and_text_shuffle(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    plan = final_plan(sharding.with_shards(docs_df, 100_000))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange hashpartitioning")
    )
    assert queries.document_shards(spark, sample_dir).count() == docs_df.count()
