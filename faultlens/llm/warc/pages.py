"""Archive web pages with payload deduplication, and list the contents of an archive."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.shaping import evaluate_once, make_struct
from faultlens.llm.warc.source import read_warc, write_warc
from faultlens.operators.joins import lookup
from faultlens.session import materialize

# Values defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
DIGEST_LABEL = "sha1:"

HTTP_HEAD = "\r\n".join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)
NO_URL = "about:blank"
# The base32 alphabets used by Spark's conv() and by RFC 4648.
SPARK_DIGITS = string.digits + string.ascii_uppercase[:22]
BASE32_DIGITS = string.ascii_uppercase + "234567"


def archive_pages(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Records are dated ``captured_at``, which defaults to now. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response, and
    its duplicates become revisit records that refer to it and contain only the HTTP headers.

    A null html is written as an empty payload. A null or empty url becomes ``about:blank``, and
    whitespace in a url is percent-encoded. A page with a null id is always a response. Duplicate
    rows produce duplicate records.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length(payload) >= min_revisit_bytes
    )
    # The archive identifies payloads by SHA-1, but known collisions make it unsafe as a dedup key.
    keyed_df = pages.select(
        "page_id",
        _target_uri().alias("target_uri"),
        payload.alias("payload"),
        F.when(can_deduplicate, F.unhex(F.sha2(payload, 256))).alias("content"),
    )
    page = make_struct(page_id=F.col("page_id"), target_uri=F.col("target_uri"))
    duplicate_groups_df = materialize(
        keyed_df.groupBy("content")
        .agg(F.max(page).alias("original"), F.count("content").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    joined_df = lookup(keyed_df, duplicate_groups_df, "content", "page_id", "left")
    hashed_df = joined_df.withColumn("sha1", evaluate_once(F.sha1("payload")))
    write_warc(_as_records(hashed_df, captured_at or datetime.now(UTC)), directory)


def list_pages(spark: SparkSession, directory: str) -> DataFrame:
    """List each record's ``page_id``, payload length and digest, ``record_type`` and ``refers_to``.

    For responses, the length and base32 SHA-1 are computed from the stored payload. For revisits,
    they are read from the headers in a scan that does not decompress payloads, and ``refers_to`` is
    the ``page_id`` of the original response.
    """
    record_type = F.col("record_type")
    common_cols = ["page_id", "record_type"]
    responses_df = read_warc(
        spark, directory, [*common_cols, "payload"], record_type == "response"
    )
    revisit_cols = [*common_cols, "http_headers", "payload_digest", "refers_to_page_id"]
    revisit_summary_df = read_warc(
        spark, directory, revisit_cols, record_type == "revisit"
    ).select(
        "page_id",
        F.try_element_at("http_headers", F.lit("content-length")).try_cast("long"),
        F.substring_index("payload_digest", ":", -1),
        record_type,
        "refers_to_page_id",
    )
    response_summary_df = responses_df.withColumn(
        "sha1", evaluate_once(F.sha1("payload"))
    ).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        _base32(F.col("sha1")).alias("payload_digest"),
        record_type,
        F.lit(None).cast("long").alias("refers_to"),
    )
    return response_summary_df.union(revisit_summary_df)


def _as_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    sha1, original = F.col("sha1"), F.col("original")
    is_revisit = original["page_id"] != F.col("page_id")
    http_head = F.format_string(HTTP_HEAD, F.length("payload")).cast("binary")
    revisit_fields = {
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": _record_id(
            original["page_id"], original["target_uri"], sha1, captured_at
        ),
        "refers_to_target_uri": original["target_uri"],
        "refers_to_page_id": original["page_id"],
    }
    return pages.select(
        "page_id",
        "target_uri",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id"), F.col("target_uri"), sha1, captured_at).alias(
            "record_id"
        ),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.concat(F.lit(DIGEST_LABEL), _base32(sha1)).alias("payload_digest"),
        *(
            F.when(is_revisit, value).alias(name)
            for name, value in revisit_fields.items()
        ),
        F.lit(HTTP_RESPONSE).alias("content_type"),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )


def _target_uri() -> Column:
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit(NO_URL))
    for char in string.whitespace:
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _record_id(
    page_id: Column, uri: Column, sha1: Column, captured_at: datetime
) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can derive the id of its response."""
    digest = F.md5(F.concat_ws(" ", page_id, uri, sha1, F.lit(captured_at.isoformat())))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex SHA-1 to base32, mapping every 10 hex digits to 8 base32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    return F.translate(F.concat(*chunks), SPARK_DIGITS, BASE32_DIGITS)
