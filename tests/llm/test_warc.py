import gzip
import random
import tracemalloc
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from quotemill.llm import queries, warc
from quotemill.llm.page_archive import archive_pages, list_pages
from tests.llm.corpus import make_df, sort_rows, generate_text, collect_sorted_tuples
from tests.support import table

# Synthetic pages. One payload mimics the start of a WARC record, and one URL mimics an extra header field.
LONG_TEXT = generate_text(random.Random(3), 400)
PAGES = [
    (7, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/a b\r\nWARC-Type: request", "<p>same</p>"),
    (3, "http://b.example/a b\r\nWARC-Type: request", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (10, "http://c.example/", None),
    (11, "http://c.example/", ""),
    (12, "http://é.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é"),
    (13, "http://d.example/", LONG_TEXT),
    (14, "http://d.example/", LONG_TEXT),
]


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def brute_force_warc_records(pages, min_revisit_bytes=0):
    first_id_by_payload, records = {}, []
    for page_id, _, html in sort_rows(pages):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = ("revisit", first_id) if is_revisit else ("response", None)
        records.append((page_id, len(payload), digest(payload), *type_and_reference))
    return sort_rows(records)


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("min_revisit_bytes", [0, 100])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    archives_df = archive_pages(
        make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes, chunk_bytes=1000
    )
    pages_df = list_pages(warc.read_chunks(spark, str(tmp_path), chunk_bytes=777))
    assert sum(row.records for row in archives_df.collect()) == len(PAGES)
    assert collect_sorted_tuples(
        pages_df.filter("is_intact").drop("url", "is_intact")
    ) == brute_force_warc_records(PAGES, min_revisit_bytes)


def test_chunks_have_running_digest_and_can_be_rewritten(spark, tmp_path):
    archive_pages(make_pages_df(spark, PAGES[-1:]), str(tmp_path / "first"))
    warc.write_archives(
        warc.read_chunks(spark, str(tmp_path / "first"), chunk_bytes=999),
        str(tmp_path / "second"),
    )
    chunks = (
        warc.read_chunks(spark, str(tmp_path / "second"), chunk_bytes=4096)
        .orderBy("chunk_no")
        .collect()
    )
    payload = LONG_TEXT.encode()
    assert [chunk.data for chunk in chunks] == [
        payload[offset : offset + 4096] for offset in range(0, len(payload), 4096)
    ]
    assert all(
        chunk.digest_so_far == digest(payload[: chunk.bytes_so_far]) for chunk in chunks
    )
    assert [chunk.chunk_no for chunk in chunks if chunk.is_last] == [len(chunks) - 1]


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    chunk_bytes = 1 << 16
    chunk_count = 1024
    headers = [
        ("WARC-Record-ID", "<urn:x>"),
        ("Content-Length", str(chunk_bytes * chunk_count)),
    ]
    tracemalloc.start()
    with path.open("wb") as stream:
        warc._write_records(
            stream,
            (
                ("<urn:x>", n, n == chunk_count - 1, headers, b"", bytes(chunk_bytes))
                for n in range(chunk_count)
            ),
            1,
        )
    bytes_read = sum(
        len(chunk["data"]) for chunk in warc._read_archive(f"file:{path}", chunk_bytes)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == chunk_bytes * chunk_count and peak_memory < bytes_read / 20


def test_reads_uncompressed_warc_with_lowercase_folded_and_repeated_headers(
    spark, tmp_path
):
    header = b"WARC/1.0\r\nwarc-record-id: <urn:a>\r\nNote: one\r\n two\r\nNote: three\r\ncontent-length: 2\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(header + b"hi\r\n\r\n")
    [chunk] = warc.read_chunks(spark, str(tmp_path)).collect()
    assert (chunk.record_id, chunk.data, chunk.fields["Note"]) == (
        "<urn:a>",
        b"hi",
        "one two, three",
    )


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    # Deliberately truncated: Content-Length exceeds the actual payload size.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.read_chunks(spark, str(tmp_path)).count()


def test_out_of_order_chunks_fail_without_leaving_partial_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, PAGES[-1:]), str(tmp_path / "first"))
    incomplete_chunks_df = warc.read_chunks(
        spark, str(tmp_path / "first"), chunk_bytes=999
    ).filter("chunk_no != 2")
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(incomplete_chunks_df, str(tmp_path / "second"))
    assert not list((tmp_path / "second").iterdir())


def test_empty_input_returns_no_records(spark, tmp_path):
    assert archive_pages(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert list_pages(warc.read_chunks(spark, str(tmp_path))).isEmpty()


def test_warc_round_trip_query_matches_brute_force(spark, folder):
    expected = brute_force_warc_records(
        [tuple(page.values()) for page in table(folder, "pages")]
    )
    assert (
        collect_sorted_tuples(
            queries.warc_round_trip(spark, folder).drop("url", "is_intact")
        )
        == expected
    )
