"""Check queries that have a SQL equivalent against DuckDB."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultlens.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_prose
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    check_selected_queries,
    settings,
)

SQL_BY_QUERY = {
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    rng = np.random.default_rng(1)
    near_duplicates = [
        f"{generate_prose(0, 12)}\n{replace_words(generate_prose(n % 3, 150), n, n % 5)}"
        for n in range(30)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *near_duplicates]
    vectors = rng.normal(size=(12, 8))[np.arange(400) % 12] + rng.normal(
        0, 0.15, (400, 8)
    )
    vectors = vectors.tolist()
    vectors[50:55] = (
        None,
        [0.0] * 8,
        [1.0] * 7 + [None],
        [np.nan] * 8,
        [1.0] * 7 + [np.inf],
    )
    vectors[100:110] = [vectors[100]] * 10
    embeddings = {
        "vec_id": range(400),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(
            [None if n % 17 == 0 else n % 2 for n in range(400)], pa.int32()
        ),
    }
    pq.write_table(pa.table(embeddings), data_dir / "embeddings.parquet")
    docs_table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs_table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def corpus_comparisons(request, spark):
    """Compare queries with DuckDB, forcing shuffle joins on the edge-case corpus to mimic large tables."""
    data_dir = request.getfixturevalue(request.param)

    def check_query(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with settings(spark, NO_BROADCAST if request.param == "odd_dir" else {}):
        return check_selected_queries(request, check_query)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(corpus_comparisons, query):
    corpus_comparisons[query].result()
