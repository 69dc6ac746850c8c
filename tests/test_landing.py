import json
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from quotemill import schemas
from quotemill.sources.posted_batches import read_requests
from quotemill.sources.vendor import UrlFetcher
from tests.support import (
    START,
    assert_rows_equal,
    make_df,
    make_raw_object,
    collect_rows,
)


def get_raw_object_bodies(lake) -> dict[str, bytes]:
    objects_df = lake.raw.objects().selectExpr(
        "object_key", "CAST(body AS BINARY) AS body"
    )
    return {row["object_key"]: row["body"] for row in collect_rows(objects_df)}


def get_raw_file_mtimes(lake) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.raw.folder).rglob("*")
        if path.is_file()
    }


def test_raw_zone_prevents_path_traversal_in_object_keys(spark, lake):
    lake.raw.put(
        make_df(
            spark, [{"object_key": "../../outside", "body": "x"}], schemas.RAW_OBJECTS
        )
    )
    assert get_raw_object_bodies(lake) == {"../../outside": b"x"}
    assert len(get_raw_file_mtimes(lake)) == 1


def test_packed_objects_persist_after_source_files_are_deleted(spark, lake):
    assert lake.raw.pack() == 0
    for bodies, expected_count in (
        ({"a/1": "old", "a/2": "kept"}, 2),
        ({"a/1": "new"}, 1),
        ({}, 0),
    ):
        lake.raw.put(
            make_df(
                spark,
                [make_raw_object(*item) for item in bodies.items()],
                schemas.RAW_OBJECTS,
            )
        )
        assert lake.raw.pack() == expected_count
    expected_objects = collect_rows(lake.raw.objects())
    for file in get_raw_file_mtimes(lake):
        file.unlink()
    assert (
        lake.raw.put(
            make_df(spark, [make_raw_object("a/2", "again")], schemas.RAW_OBJECTS),
            replace=False,
        )
        == 0
    )
    assert_rows_equal(lake.raw.objects(), expected_objects)
    assert get_raw_object_bodies(lake) == {"a/1": b"new", "a/2": b"kept"}


def create_feed_run_df(spark, tickers):
    run = {
        "run_id": 1,
        "started_at": START,
        "tickers": tickers,
        "lookback": "5d",
        "bar_size": "1d",
    }
    return make_df(spark, [run], schemas.FEED_RUNS)


def test_fetcher_url_encodes_ticker_and_returns_http_error_status(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("BUSY"):
            raise HTTPError(url, 429, "refused", None, None)
        return addinfourl(BytesIO(url.encode()), {}, url, 200)

    monkeypatch.setattr("quotemill.sources.vendor.urlopen", fake_urlopen)
    fetch = UrlFetcher("https://vendor.example/{ticker}")
    assert (fetch(ticker="A&B"), fetch(ticker="BUSY")) == (
        (200, b"https://vendor.example/A%26B"),
        (429, None),
    )


def test_prefix_listing_scans_only_matching_directory(spark, lake):
    lake.raw.put(
        make_df(
            spark,
            [make_raw_object(key, "x") for key in ("a/x1", "a/y1", "ab/x2")],
            schemas.RAW_OBJECTS,
        )
    )
    listing_df = lake.raw.listing_from("a/x")
    assert_rows_equal(listing_df.select("object_key"), [{"object_key": "a/x1"}])
    assert {Path(file).parent.name for file in listing_df.inputFiles()} == {"a"}
