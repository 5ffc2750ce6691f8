"""Queries that run each corpus operator with production settings on the tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm import (
    block_search,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    sharding,
)
from faultlens.llm.bpe import BpeTokenizer
from faultlens.llm.token_counts import UnigramVocabulary, with_token_counts
from faultlens.llm.vocabularies import tokenizer_file
from faultlens.llm.warc.pages import archive_pages, list_pages
from faultlens.session import new_scratch_folder

FOLDS = 5
QUERY_ID_STEP = 50
NEIGHBOURS = 5
SHARD_BYTES = 16 << 20
SOURCE_WEIGHTS = (1, 2, 3)
UNIGRAM_FILE = "piece_bpe_32k.model"
BPE_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the one in five documents held out of training to evaluate the ranker."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_documents(docs, training_labels(spark, folder))
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "strength")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, return the top five other vectors by integer inner product."""
    weights = block_search.quantized("embedding").alias("weights")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", weights)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    index = block_search.build_index(vectors)
    return block_search.search(index, queries, NEIGHBOURS, skip_own_id=True)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster within its label."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram token count and log-probability."""
    vocabulary = UnigramVocabulary.load(tokenizer_file(UNIGRAM_FILE))
    docs = read_table(spark, folder, "documents")
    return with_token_counts(docs, vocabulary).select("doc_id", "n_tokens", "log_prob")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the archived pages."""
    archive_folder = new_scratch_folder(spark)
    archive_pages(read_table(spark, folder, "pages"), archive_folder)
    return list_pages(spark, archive_folder)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by shingle Jaccard similarity."""
    return jaccard_join.cluster_similar_documents(
        read_table(spark, folder, "documents"), count_links=False
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to size-bounded shards and return their shard assignments."""
    docs = read_table(spark, folder, "documents")
    sharded = sharding.write_shards(
        docs, f"{new_scratch_folder(spark)}/shards", SHARD_BYTES
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return sharded.select("doc_id", n_bytes, *sharding.SHARD_COLUMNS)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of its remaining text."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    round_trip = BpeTokenizer(spark, tokenizer_file(BPE_FILE)).round_trip(
        "text", packed=True
    )
    docs = read_table(spark, folder, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return docs.select(
        "doc_id",
        (F.length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded_text", 256).alias("decoded_sha256"),
    )
