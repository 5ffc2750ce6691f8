import base64
import gzip
import hashlib
import io
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from faultlens.llm import queries
from faultlens.llm.warc import records, source
from faultlens.llm.warc.pages import archive_pages, list_pages
from faultlens.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_columns_named
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    collect_sorted_rows,
)

COMPRESSORS = {
    "plain": bytes,
    "marked gzip": records.gzip_member,
    "foreign gzip": gzip.compress,
}


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size: int = -1) -> bytes:
        data = super().read(size)
        self.bytes_read += len(data)
        return data


def make_warc_record(
    page_id: int, block: bytes, kind: str = "resource", **headers
) -> bytes:
    return records.encode_record(
        {"WARC-Type": kind, "Page-ID": page_id, **headers}, block
    )


def expected_listing(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    def build_row(page_id: int | None, html: str) -> tuple:
        payload = html.encode()
        duplicate_ids = [
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == html
        ]
        canonical_id = max(duplicate_ids, default=None)
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        return page_id, len(payload), digest, *type_and_reference

    return [build_row(page_id, html or "") for page_id, _, html in pages]


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    """Write synthetic WARC files in all three formats, plus a hidden file mimicking a failed task's output."""
    crawl_dir = tmp_path_factory.mktemp("crawl")
    for index, (name, compress) in enumerate(COMPRESSORS.items()):
        warc_records = [
            (
                make_warc_record(
                    n,
                    b"HTTP/1.1 404 Gone\r\nA: 1\r\n\t2\r\na: 3\r\n\r\nbody",
                    "response",
                    **headers,
                )
                if n % 2
                else make_warc_record(n, b"note", "metadata")
            )
            for n in range(10 * index, 10 * index + 10)
            for headers in [
                {"content-type": "application/http", "WARC-Target-URI": f"http://x/{n}"}
            ]
        ]
        suffix = ".warc" if name == "plain" else ".warc.gz"
        (crawl_dir / f"{name}{suffix}").write_bytes(
            b"".join(map(compress, warc_records))
        )
    (crawl_dir / ".unfinished.warc").write_bytes(make_warc_record(99, b"lost")[:-9])
    return str(crawl_dir)


@pytest.mark.parametrize("packing", COMPRESSORS)
def test_reader_reads_or_skips_arbitrary_blocks(packing):
    random_blocks = map(random.Random(1).randbytes, range(0, 3_000, 37))
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", *random_blocks]
    archive = b"".join(
        COMPRESSORS[packing](make_warc_record(n, block))
        for n, block in enumerate(blocks)
    )
    for selection in (slice(None), slice(1, None, 3)):
        reader, page_ids = (
            records.RecordReader(io.BytesIO(archive)),
            range(len(blocks))[selection],
        )
        actual = [
            reader.read_rest()
            for headers in reader
            if int(headers["page-id"]) in page_ids
        ]
        assert actual == blocks[selection]
    with pytest.raises(records.ArchiveError):
        list(records.RecordReader(io.BytesIO(archive[:-100])))


@pytest.mark.parametrize("packing", ["plain", "marked gzip"])
def test_skipped_payloads_are_not_read(packing):
    file = CountingFile(
        COMPRESSORS[packing](make_warc_record(1, random.Random(1).randbytes(200_000)))
        * 10
    )
    assert len(list(records.RecordReader(file))) == 10 and file.bytes_read < 10_000


@pytest.mark.parametrize("packing", COMPRESSORS)
def test_reader_tolerates_extra_blank_lines_between_records(packing):
    archive = b"".join(
        COMPRESSORS[packing](make_warc_record(n, b"x") + b"\r\n" * n) for n in range(6)
    )
    page_ids = [
        int(headers["page-id"]) for headers in records.RecordReader(io.BytesIO(archive))
    ]
    assert page_ids == list(range(6))


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
@pytest.mark.parametrize(
    "content_type", ["application/http", "Application/HTTP; msgtype=response"]
)
def test_payload_starts_after_http_headers_regardless_of_line_ending(
    tmp_path, line_end, content_type
):
    body = b"\nfirst\r\n\r\nsecond\n\n"
    message = line_end.join(
        [b"HTTP/1.0 200 OK", b"Server: old", b" and odd", b"", body]
    )
    archive_path = tmp_path / "made-up.warc"
    archive_path.write_bytes(
        make_warc_record(1, message, "response", **{"Content-Type": content_type})
    )
    reader = source.WarcReader(
        str(archive_path), source.SCHEMA, 10**6, min_partitions=1
    )
    (batch,) = reader.read(reader.partitions()[0])
    assert batch.select(source.BLOCK_COLUMNS).to_pylist() == [
        {
            "http_status": 200,
            "http_headers": [("server", "old and odd")],
            "payload": body,
        }
    ]


def test_files_are_packed_into_partitions_by_size(crawl):
    def count_files_per_partition(partition_bytes: int) -> list[int]:
        reader = source.WarcReader(
            crawl, source.SCHEMA, partition_bytes, min_partitions=1
        )
        return [len(partition.value) for partition in reader.partitions()]

    assert count_files_per_partition(10**6) == [3] and count_files_per_partition(
        10
    ) == [1, 1, 1]


def test_only_header_filters_are_pushed_down(crawl):
    reader = source.WarcReader(crawl, source.SCHEMA, 10**6, min_partitions=1)
    block_filter = api.EqualTo(("http_status",), 404)
    header_filters = [
        api.Not(api.In(("target_uri",), ("http://x/1",))),
        api.LessThan(("page_id",), 6),
    ]
    assert reader.pushFilters([block_filter, *header_filters]) == [block_filter]
    (batch,) = reader.read(reader.partitions()[0])
    assert batch["page_id"].to_pylist() == [3, 5]


def test_filter_pushdown_matches_spark_filtering(spark, crawl):
    unfiltered_df = spark.createDataFrame(source.read_warc(spark, crawl).toArrow())
    assert collect_sorted_rows(
        unfiltered_df.filter("page_id IN (10, 11)").select(*source.BLOCK_COLUMNS)
    ) == [
        (None, None, b"note"),
        (404, [("a", "1 2, 3")], b"body"),
    ]
    for condition in (
        "record_type = 'response' AND page_id >= 13 AND target_uri NOT LIKE '%5'",
        "NOT (target_uri <=> 'http://x/1') AND content_length IN (4, 41, NULL)",
    ):
        filtered_df = source.read_warc(spark, crawl, where=condition).select("page_id")
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
            unfiltered_df.filter(condition).select("page_id")
        )
        (residual_filter,) = re.findall(r"\) Filter (.*)", final_plan(filtered_df))
        assert "#" not in residual_filter


@pytest.mark.parametrize("pushed", [None, "page_id >= 0"])
def test_filter_does_not_leak_into_parent_dataframe(spark, crawl, pushed):
    records_df = source.read_warc(spark, crawl, ["page_id", "record_type"], pushed)
    responses_df, non_responses_df = (
        records_df.filter(f"record_type {op} 'response'") for op in ("=", "<>")
    )
    assert responses_df.count() == 15 and records_df.count() == 30
    assert (
        responses_df.union(non_responses_df).union(records_df).distinct().count() == 30
    )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = collect_rows(queries.read_table(spark, sample_dir, "pages"))
    assert_same_rows(
        collect_rows(queries.archived_pages(spark, sample_dir)), expected_listing(pages)
    )


def test_data_source_resolves_from_another_thread(spark, tmp_path):
    rows = [(1, "http://example.org/", "<p>one</p>"), (2, None, "<p>one</p>")]

    def round_trip() -> list[tuple]:
        archive_pages(make_pages_df(spark, rows), str(tmp_path))
        return collect_rows(list_pages(spark, str(tmp_path)))

    with ThreadPoolExecutor(1) as pool:
        assert_same_rows(pool.submit(round_trip).result(), expected_listing(rows))


def test_files_from_partial_commit_are_not_visible(spark, tmp_path):
    def stage_files(page_id: int) -> tuple[source.WarcWriter, source.WrittenFiles]:
        writer = source.WarcWriter(str(tmp_path), compress=True, file_bytes=1)
        batch = pa.record_batch({"page_id": [page_id] * 2, "block": [b"a", b"b"]})
        return writer, writer.write(iter([batch]))

    (successful_writer, successful_files), (failed_writer, failed_files) = stage_files(
        1
    ), stage_files(2)
    successful_writer.commit([successful_files])
    with pytest.raises(FileNotFoundError):
        failed_writer.commit(
            [
                source.WrittenFiles(
                    [failed_files.names[0], "lost", failed_files.names[1]]
                )
            ]
        )
    assert collect_rows(source.read_warc(spark, str(tmp_path), ["page_id"])) == [
        (1,),
        (1,),
    ]


def test_revisits_refer_to_duplicate_with_highest_page_id(
    spark, tmp_path, without_broadcast
):
    # The last URL simulates a header injection attempt.
    urls = [
        None,
        "",
        "http://example.org/é ü",
        "http://example.org/\r\nWARC-Type: request",
    ]
    html_bodies = [*EDGE_CASE_TEXTS, "<p>long</p>" * 500_000] * 3
    rows = [(n, urls[n % 4], html) for n, html in enumerate(html_bodies, start=-3)]
    rows += [rows[6], rows[-2], (None, None, html_bodies[6])]
    pages_df = with_columns_named(
        make_pages_df(spark, rows), "payload", "content", "sha1", "block"
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert_same_rows(
        collect_rows(list_pages(spark, str(tmp_path))), expected_listing(rows, 2)
    )

    columns = ["page_id", "record_id", "refers_to_page_id", "refers_to"]
    warc_rows = source.read_warc(
        spark, str(tmp_path), columns, F.col("page_id").isNotNull()
    ).collect()
    assert {row[2:] for row in warc_rows if row.refers_to} <= {
        row[:2] for row in warc_rows
    }
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"<p>long</p>") == 500_000
        and b"\nWARC-Type: request" not in decompressed
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new folder"))
    assert list_pages(spark, str(tmp_path / "new folder")).isEmpty()
