"""A small snapshot of edge cases. All data is synthetic, including the corrupted files and requests."""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    HEADER,
    make_model_artifact,
    csv_text,
    day,
    payload_text,
    to_posted_quote,
    make_raw_object,
    reply_text,
    make_request,
    make_quote_series,
    make_staged_quote,
)

BUSY = "XQZ-IDX"

# Falls in New York's daylight saving gap, which must not affect timezone-naive timestamps.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 120)


def build_edge_case_tables() -> dict[str, list[dict]]:
    runs, bars = feed_runs_and_bars()
    return {
        "staged_quotes": staged_quotes(),
        "raw_objects": csv_objects() + json_objects(),
        "inbox_files": inbox_files(),
        "feed_runs": runs,
        "feed_bars": bars,
        "vendor_replies": vendor_replies(),
        "hot_requests": hot_requests(),
        "read_requests": read_requests(),
        "model_artifacts": [
            make_model_artifact(
                model_id, day(model_id % 3), threshold=1 + model_id / 10
            )
            for model_id in range(1, 7)
        ],
    }


def staged_quotes() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for n in range(600):
        trend = (
            100 + 40 * abs(n % 240 - 120) / 120 + rng.uniform(0, 0.2 if n < 300 else 9)
        )
        delay = rng.choice([0] * 20 + [3, 30])
        rows.append(
            make_staged_quote(
                BUSY,
                day(n / 8),
                0 if n in (333, 500) else trend,
                1000 + n,
                loaded_at=day(n // 8 + delay),
            )
        )
    for length in (1, 19, 20, 21, 39, 40):
        rows += make_quote_series(f"LEN{length}", length)
    rows += (
        make_quote_series("BOTH", 60)
        + make_quote_series("BOTH", 60, first_day=5, source="dataset")
        + make_quote_series("BOTH", 25, source="other")
    )
    rows += (
        make_quote_series("", 45)
        + make_quote_series("ØRE", 45)
        + make_quote_series("lower", 45)
        + make_quote_series("\U0001d538", 22)
        + make_quote_series("Ａ", 22)
    )
    rows += [
        make_staged_quote("HALT", day(n), 50, 0 if 10 <= n < 45 else 10)
        for n in range(90)
    ]
    rows += [
        make_staged_quote(
            "SIGNED", day(n), (-1) ** n * 7, (-1) ** (n // 3) * 2**40 + n // 30
        )
        for n in range(70)
    ]
    rows += [
        make_staged_quote("SPLIT", day(n), [100, 50, 20, 7.9999, 4][n // 21])
        for n in range(100)
    ]
    rows += [
        make_staged_quote("PAUSE", day(n * n / 3), 10 + n % 4) for n in range(30)
    ] + [make_staged_quote("PAUSE", DST_GAP_TIMESTAMP, 9)]
    load_time_fns = {
        "SHUFFLED": lambda n: day(rng.randrange(90)),
        "BACKWARD": lambda n: day(100 - n // 3),
        "BACKFILL": lambda n: day(70 + n // 40 if n < 120 else 0),
        "OUTRIDER": lambda n: day(0 if n == 149 else n),
    }
    for ticker, get_load_time in load_time_fns.items():
        rows += [
            {**row, "loaded_at": get_load_time(n)}
            for n, row in enumerate(make_quote_series(ticker, 150))
        ]
        rows += [
            make_staged_quote(ticker, day(quote_day), 0, loaded_at=day(load_day))
            for quote_day, load_day in ((30.5, 1), (130.5, 80))
        ]
    rng.shuffle(rows)
    return rows


def csv_objects() -> list[dict]:
    def make_line(day_offset, ticker="ODD", **overrides):
        fields = {
            "date": f"{day(day_offset):%Y-%m-%d}",
            "open": "2",
            "high": "3",
            "low": "1",
            "close": "2",
            "volume": "5",
        }
        return ",".join([*{**fields, **overrides}.values(), ticker])

    closes = [
        "5D",
        "inf",
        "0x1A",
        "1_0",
        '"1,204"',
        "-",
        ".",
        "1e",
        "NaN",
        "nan",
        "#N/A",
        "None",
        " ",
    ]
    closes += [
        "+2",
        " 2.5 ",
        "2.",
        ".25e1",
        "2.00005",
        "2.000049999999999999999",
        "１",
        "1e999",
    ]
    volumes = [
        "12.7",
        "-12.7",
        "1e3",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.5",
        "1e30",
    ]
    volumes += [
        "41.99999999999999999",
        "0.999999999999999999999999",
        " +.125e3 ",
        "1e-400",
        "900719925474099300e-2",
    ]
    dates = [
        "2026-02-30",
        "2026-1-1",
        "2026-01-01T00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 10:00:60",
    ]
    dates += [
        "0000-01-01",
        " 2026-01-01",
        "2026-01-01 10:00",
        "1582-10-10",
        "2026-03-08 02:30:00",
        "2024-02-29",
    ]
    tickers = [
        " odd\t",
        "\xa0ODD ",
        "NA",
        " ",
        "ELEVENCHARS",
        "tencharsok",
        "ninecharsß",
        "ø",
        '"A""B"',
        "x" * 5000,
    ]
    edge_case_lines = [make_line(n, close=value) for n, value in enumerate(closes)]
    edge_case_lines += [
        make_line(30 + n, volume=value) for n, value in enumerate(volumes)
    ]
    edge_case_lines += [make_line(0, date=value) for value in dates] + [
        make_line(40, ticker) for ticker in tickers
    ]
    edge_case_lines += [
        make_line(50, low=low) for low in ("0", "-1", "2.5", "0.00004", "1")
    ] + [make_line(51, high="1.5")]
    edge_case_lines += [
        make_line(52, high=high)
        for high in ("1e10", "9999999999.99995", "9999999999.9999")
    ] + ["2026-01-01,2", HEADER]
    valid_csv = csv_text(make_quote_series("FILE", 45))
    bodies = {
        "odd.csv": "\n".join([HEADER, *edge_case_lines]),
        "plain.csv": valid_csv,
        "Plain (1).csv": valid_csv.replace(",FILE", "0,file"),
        "deeper/é+%20.txt": csv_text(make_quote_series("BOTH", 70, first_day=0)),
        "windows.csv": "\ufeff\r\n"
        + csv_text(make_quote_series("CRLF", 3)).replace("\n", "\r\n\r\n"),
        "reordered.csv": (
            'Name,note,volume,close,low,high,"open",date\nMIX,"a, ""b""",5,2,1,3,2,2026-01-01\nMIX,5" nail\n'
        ),
        "twice.csv": f"{HEADER},close\n{make_line(0, 'TWICE')},9\n",
        "cased.csv": valid_csv.replace("Name", "name").replace("date", " date"),
        "semicolons.csv": valid_csv.replace(",", ";"),
        "long.csv": valid_csv + make_line(99) + ",\n",
        "open_quote.csv": valid_csv
        + make_line(99, close='"2')
        + "\n"
        + make_line(98, close='2"'),
        "open_header.csv": '"date,open\n1,2\n',
        "header_only.csv": HEADER,
        "blank.csv": "\n\r\n",
        "empty.csv": "",
    }
    unmatched_keys = [
        "source_dataset_old/a.csv",
        "source_dataset",
        "loose.csv",
        "/rooted",
        "per%cent/a_b",
    ]
    objects = [
        make_raw_object(f"source_dataset/{name}", body, day(n % 3))
        for n, (name, body) in enumerate(bodies.items())
    ]
    return objects + [make_raw_object(key, valid_csv) for key in unmatched_keys]


def json_objects() -> list[dict]:
    valid_fields = '"date": "2026-01-0%d", "open": 2, "high": 3, "low": 1, "volume": 5'
    records = [
        "{%s, %s}" % (valid_fields % (n % 9 + 1), extra_fields)
        for n, extra_fields in enumerate(
            [
                '"close": NaN, "Name": "NaN"',
                '"close": "NaN", "Name": "J"',
                '"close": 2, "Name": NaN',
                '"close": 2, "Name": "NaN", "note": "say \\"NaN\\" \\\\"',
                '"close": " 2.00005 ", "Name": "NA"',
                '"close": 2.00005, "Name": ""',
                '"close": true, "Name": "J"',
                '"close": [2], "Name": "J"',
                '"close": {"value": 2}, "Name": "J"',
                '"close": 1e999, "Name": "J"',
                '"Close": 2, "Name": "J"',
                '"close": 1.00004999999999999999, "volume": 9007199254740993.0, "Name": "DIGITS"',
                '"close": 2e0, "Name": 7203',
                '"close": 9, "close": 2, "Name": "\\u00f8"',
            ]
        )
    ]
    records_json = ", ".join(records)
    envelope = '"params": {"tickers": ["A", "A"], "period": "5d", "interval": "1d"}, "record_count": "0"'
    bodies = {
        "objects": f'{{"ingested_at": "2026-03-08T04:30:00.5+02:00", "record_count": 13, "records": [{records_json}]}}',
        "mixed": f'{{"ingested_at": "?", "params": 5, "record_count": 1.5, "records": [5, null, "x", [], {records_json}]}}',
        "none": f'{{"ingested_at": "2026-03-08T02:30:00", {envelope}, "records": []}}',
        "minutes": '{"ingested_at": "2026-01-01T10:00+02:00", "records": []}',
        "null": '{"records": null}',
        "object": f'{{"records": {records[4]}}}',
        "cut": f'{{"records": [{records_json}',
        "cut_late": f'{{"records": [{records_json}], "source": ',
        "trailing": f'{{"records": [{records_json}]}} and more',
        "two": f'{{"records": [{records_json}]}}, {{}}',
        "wrapped": f'[{{"records": [{records_json}]}}]',
        "single_quotes": "{'records': [{}]}",
        "bad_token": f'{{"records": [{records_json}, {{"close": 1x}}]}}',
        "empty": "",
    }
    objects = [
        make_raw_object(f"source_api/feed_{name}.json", body, day(1))
        for name, body in bodies.items()
    ]

    rng = random.Random(2)
    late_quotes = make_quote_series("POLLED", 70) + make_quote_series("LEN19", 8, 19)
    late_quotes += [
        make_staged_quote(BUSY, day(n / 5 + 0.01), 110) for n in range(300, 420)
    ]
    late_quotes += [
        make_staged_quote("POLLED", day(50.5), 0.00004)
        | {"close": 0.00004, "low": 0.00004}
    ]
    for i in range(40):
        quotes = [{**quote, "volume": i + 1} for quote in rng.sample(late_quotes, 25)]
        landed_at = DST_GAP_TIMESTAMP + timedelta(minutes=rng.randrange(0, 300, 10))
        objects.append(
            make_raw_object(
                f"source_api/_poll: {i}é.json", payload_text(quotes), landed_at
            )
        )
    for i, request in enumerate(hot_requests()):
        body = (request["body"] or "").removeprefix('{"data": ').removesuffix("}")
        objects.append(
            make_raw_object(f"source_api/ingest_fast_{i}.json", body, day(i % 7))
        )
    return objects


def inbox_files() -> list[dict]:
    valid_csv = csv_text(make_quote_series("FILE", 45))
    bodies = {
        "plain.csv": valid_csv,
        "odd.csv": csv_text(make_quote_series("FRESH", 30)),
        "cased.csv": "",
        "._hidden.csv": csv_text(make_quote_series("DOT", 25)),
        "_a+b %41 [é]:*.csv": csv_text(make_quote_series("SIGNS", 25)),
        "shout.CSV": valid_csv,
        "older/plain.csv": valid_csv,
    }
    return [
        {"file_path": path, "modified_at": day(0), "body": body}
        for path, body in bodies.items()
    ]


def feed_runs_and_bars() -> tuple[list[dict], list[dict]]:
    ticker_lists = [
        " feed,,FEED\t, len20 ",
        "FEED,NONE",
        None,
        " , ",
        "SILENT",
        'Q"UOTE',
    ]
    runs = [
        {
            "run_id": run_id,
            "started_at": DST_GAP_TIMESTAMP,
            "tickers": tickers,
            "lookback": "5d",
            "bar_size": "1d",
        }
        for run_id, tickers in zip((9, 10, 11, 12, 13, 14), ticker_lists, strict=True)
    ]
    runs.append(
        {
            **runs[0],
            "run_id": 15,
            "started_at": day(200),
            "tickers": "FEED,CUT,LATE,BUSY,LIST,GAP,NOON,LOST",
        }
    )
    edge_cases = [
        {"close": None},
        {"open": float("nan")},
        {"high": float("inf")},
        {"high": 1e10},
        {"low": 0.0},
    ]
    edge_cases += [{"volume": None}]
    edge_cases += [
        {"low": 500.0},
        {"low": 0.00005},
        {"low": 1.00015},
        {"ticker": " feed"},
        {"ticker": "ELEVENCHARS"},
    ]
    bars = []
    for run_id in (9, 10, 11, 12, 14, 99):
        quotes = make_quote_series(
            "FEED", 40, first_day=run_id % 4
        ) + make_quote_series("LEN20", 22)
        for seq, quote in enumerate(quotes, start=1):
            timestamps = {
                "fetched_at": day(run_id % 2),
                "bar_time": quote["quote_date"],
            }
            overrides = (
                edge_cases[seq - 1]
                if run_id in (10, 99) and seq <= len(edge_cases)
                else {}
            )
            bars.append(
                {
                    "run_id": run_id,
                    "seq": seq * 150,
                    **timestamps,
                    **to_posted_quote(quote),
                    **overrides,
                }
            )
    return runs, bars + bars[::7]


def vendor_replies() -> list[dict]:
    valid_body = reply_text(make_quote_series("FEED", 60)[::2])
    edge_case_body = '{"bars": [{"time": "2026-05-01T00:00:00", "open": "2", "high": 3e0, "low": NaN, "close": "a \\"b\\""}]}'
    replies = [
        (9, "FEED", 200, valid_body),
        (9, "LEN20", 200, reply_text(make_quote_series("LEN20", 25)[::-1], "Z")),
        (10, "FEED", 200, edge_case_body),
        (10, "NONE", 200, '{"bars": []}'),
        (13, "SILENT", 404, valid_body),
        (14, 'Q"UOTE', 200, reply_text(make_quote_series("Q", 22), "")),
        (15, "FEED", 200, reply_text(make_quote_series("FEED", 40, first_day=30))),
        (15, "CUT", 200, valid_body[:-1]),
        (15, "LATE", None, valid_body),
        (15, "BUSY", 200, None),
        (15, "LIST", 200, '{"bars": {}}'),
        (15, "GAP", 200, valid_body.replace("[", "[null, ")),
        (15, "NOON", 200, valid_body.replace("03T00", "03T24")),
        (99, "FEED", 200, valid_body),
    ]
    columns = ("run_id", "ticker", "status", "body")
    return [
        dict(zip(columns, reply, strict=True), ended_at=day(0))
        for reply in replies + replies[:2]
    ]


def hot_requests() -> list[dict]:
    rng = random.Random(3)

    def make_quote(ticker, date):
        return to_posted_quote(
            make_staged_quote(ticker, date, rng.uniform(90, 120), rng.randrange(3000))
        )

    tickers = [BUSY] * 6 + [
        "BOTH",
        "BOTH",
        "ØRE",
        "lower",
        "LEN39",
        "LEN40",
        "HALT",
        "SIGNED",
        "both",
        "UNKNOWN",
    ]
    requests = [
        make_request(
            request_id,
            [
                make_quote(rng.choice(tickers), day(rng.randrange(55, 100)))
                for _ in range((1, 3, 12, 70)[request_id % 4])
            ],
            rng.choice(["ingest", "ingest_fast", "other"]),
            DST_GAP_TIMESTAMP + timedelta(minutes=20 * rng.randrange(12)),
        )
        for request_id in range(1, 25)
    ]
    valid_quote = make_quote("BOTH", day(70))
    variants = {
        "ticker": [
            7203,
            "7203",
            "",
            " ",
            "ELEVENCHARS",
            "\U0001d538" * 10,
            None,
            ["A"],
        ],
        "date": [
            "2026-03-12",
            "2026-03-08T02:30:00",
            "2026-02-30",
            "2026-03-12T10:00",
            "2026-03-12T10:00:00Z",
            2026,
        ],
        "close": ["101.5", " 1e2 ", 0, -1, "NaN", "1e999", True, {}, ""],
        "volume": [12.0, "12", 12.5, -1, 2**63 - 1, 2**63, "1e3", False],
    }
    edge_case_batches = [
        [valid_quote, {**valid_quote, field: value}]
        for field, values in variants.items()
        for value in values
    ]
    edge_case_batches += [
        [],
        [None],
        [valid_quote, 5, [valid_quote], json.dumps(valid_quote)],
        [{**valid_quote, "Close": 0}],
        [{"Ticker": "A"}],
    ]
    requests += [
        make_request(100 + i, quotes, "ingest_fast", day(67))
        for i, quotes in enumerate(edge_case_batches)
    ]
    body = make_request(0, [valid_quote])["body"]
    edge_case_bodies = [None, "", "null", "{}", body[:-1], body + "x", f"[{body}]"]
    edge_case_bodies += [body.replace('"', "'"), body.replace("data", "Data")]
    edge_case_bodies += [
        '{"data": {"quotes": "none"}}',
        '{"data": {"quotes": {}}}',
        f'{{"data": [{body[9:-1]}]}}',
    ]
    volume_field = f'"volume": {valid_quote["volume"]}'
    edge_case_bodies += [
        body.replace(volume_field, f'"volume": {text}')
        for text in ("12.00000000000000000001", f"{2**63 - 1}.0")
    ]
    requests += [
        {**make_request(200 + i, [], received_at=day(68)), "body": text}
        for i, text in enumerate(edge_case_bodies)
    ]
    return requests + requests[::5]


def read_requests() -> list[dict]:
    limits = [None, 0, 1, 500, 501, 1000, 1001]
    prefixes = [
        None,
        "",
        "source_dataset",
        "source_dataset/",
        "source%",
        "per%cent/a_",
        "SOURCE",
    ]
    prefixes += ["source_api/_poll: 1é"]
    tickers = [None, "", "xqz-idx", " BOTH", "both", "øre", "lower"]
    requests = [
        {"endpoint": "raw", "prefix": prefix, "page_limit": limit}
        for prefix in prefixes
        for limit in limits[:5]
    ]
    requests += [{"endpoint": "staging", "page_limit": limit} for limit in limits]
    requests += [
        {
            "endpoint": "staging",
            "ticker": ticker,
            "source": source,
            "page_offset": offset,
            "page_limit": 7,
        }
        for ticker in tickers
        for source in (None, "", "api", "dataset", "other")
        for offset in (None, -1, 58, 1500, 2**31 - 1)
    ]
    requests += [
        {
            "endpoint": "curated",
            "ticker": ticker,
            "anomalies_only": anomalies_only,
            "page_limit": limit,
        }
        for ticker in tickers
        for anomalies_only in (None, False, True)
        for limit in limits[:5]
    ]
    requests += [
        {"endpoint": endpoint, "page_limit": 3}
        for endpoint in ("raw", "staging", "curated", "x")
    ] * 70
    timestamps = [
        day(0),
        day(67),
        *(DST_GAP_TIMESTAMP + timedelta(minutes=30 * step) for step in range(9)),
    ]
    return [
        {"read_id": read_id, "received_at": timestamps[read_id % 11], **row}
        for read_id, row in enumerate(requests)
    ]
