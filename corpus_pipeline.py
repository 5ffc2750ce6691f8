"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input columns.
See each stage's operator for how it handles nulls, empty text and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm import jaccard_join, line_dedup, mixing, quality, queries
from faultlens.llm.bpe import BpeTokenizer
from faultlens.llm.vocabularies import tokenizer_file
from faultlens.session import materialize_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranker rejects."""
    return quality.keep_good_documents(docs, queries.training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines from each document and recompute ``n_chars``.

    Documents with no words left are dropped. This includes all but one copy of a frequently
    repeated text, which the next stage could no longer detect as duplicates.
    """
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return mixing.mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ids and a SHA-256 digest of the decoded text."""
    encoded = BpeTokenizer(spark, tokenizer_file(queries.BPE_FILE)).round_trip("text")
    encoded_docs = docs.select("doc_id", "source", encoded.alias("coded"))
    n_tokens = F.size("coded.token_ids").cast("long").alias("n_tokens")
    digest = F.sha2("coded.decoded_text", 256).alias("decoded_sha256")
    return encoded_docs.select("doc_id", "source", n_tokens, "coded.token_ids", digest)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only each stage's result stays materialized."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
