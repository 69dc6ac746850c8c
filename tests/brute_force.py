"""Row-by-row reference implementation of the data lake logic in pure Python. It shares no code with the library."""

import csv
import json
import re
from bisect import insort
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise
from math import fsum, isfinite, sqrt
from operator import itemgetter

import numpy as np

PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")
FILE_FIELDS = ("date", *VALUES, "Name")
POSTED_FIELDS = ("ticker", "date", *VALUES)
INDICATORS = (
    "daily_return",
    "ma_5",
    "ma_20",
    "volatility_20",
    "rsi_14",
    "volume_ratio",
    "hl_range",
    "gap",
)
FEATURES = (
    "daily_return",
    "volatility_20",
    "rsi_norm",
    "volume_ratio",
    "hl_range",
    "gap",
    "ma_ratio",
    "price_to_ma20",
)
NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None"}

key_of = itemgetter("ticker", "quote_date", "source")
series_of = itemgetter("ticker", "source")


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_csv_lines(body: str) -> list:
    """Return the fields of each non-blank line, or None for a line with an unclosed quote."""
    lines = [
        line
        for line in re.split("\r?\n", body.removeprefix("\ufeff"))
        if line.strip(" \t\r")
    ]
    parsed = [list(csv.reader([line, "next line"])) for line in lines]
    return [records[0] if len(records) == 2 else None for records in parsed]


def parse_json_object(body, allow_nan: bool = True) -> dict | None:
    def parse_constant(token):
        if not allow_nan:
            raise ValueError(token)
        return None if token == "NaN" else token

    try:
        document = json.loads(
            body or "", parse_constant=parse_constant, parse_float=Decimal
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def read_object(item: dict) -> dict | None:
    """Return a raw object with its source, status and records, or None if its key matches neither source prefix."""
    if item["object_key"].startswith("source_dataset/"):
        header, *lines = parse_csv_lines(item["body"]) or [[]]
        if header is None or any(
            line is None or len(line) > len(header) for line in lines
        ):
            return {**item, "source": "dataset", "status": "malformed", "records": []}
        records = [
            dict(reversed(list(zip(header, line, strict=False)))) for line in lines
        ]
        records = [
            {name: value for name, value in record.items() if value not in NULL_TOKENS}
            for record in records
        ]
        return {
            **item,
            "source": "dataset",
            "status": "read" if records else "no_rows",
            "records": records,
        }
    if item["object_key"].startswith("source_api/"):
        document = parse_json_object(item["body"])
        raw_records = (document or {}).get("records")
        records = (
            [record if isinstance(record, dict) else {} for record in raw_records]
            if isinstance(raw_records, list)
            else []
        )
        is_archive = isinstance((document or {}).get("quotes"), list)
        fallback_status = (
            "malformed" if document is None else "archive" if is_archive else "no_rows"
        )
        return {
            **item,
            "source": "api",
            "status": "read" if records else fallback_status,
            "records": records,
        }
    return None


def number(value) -> Decimal | None:
    is_decimal = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(value), re.ASCII
    )
    return (
        Decimal(str(value).strip())
        if is_decimal and isfinite(float(str(value)))
        else None
    )


def parse_timestamp(text, separators: str = " ") -> datetime | None:
    pattern = rf"\d{{4}}-\d\d-\d\d([{separators}]([01]\d|2[0-3]):\d\d:\d\d)?"
    if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def validate_record(record: dict) -> dict:
    """Return a raw record's rejection reason, or its typed values if it is valid."""
    if any(record.get(name) is None for name in FILE_FIELDS):
        return {"reason": "missing"}
    date, (*prices, volume) = parse_timestamp(record["date"]), (
        number(record[name]) for name in VALUES
    )
    if None in (date, volume, *prices):
        return {"reason": "type"}
    if min(prices) <= 0:
        return {"reason": "price"}
    if prices[1] < max(prices) or prices[2] > min(prices):
        return {"reason": "ohlc"}
    ticker = str(record["Name"]).strip().upper()
    if (
        len(ticker) > 10
        or max(prices) >= Decimal("9999999999.99995")
        or not -(2**63) <= int(volume) < 2**63
    ):
        return {"reason": "range"}
    rounded_prices = {
        name: number(record[name]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for name in PRICES
    }
    return {
        "reason": None,
        "ticker": ticker,
        "quote_date": date,
        **rounded_prices,
        "volume": int(volume),
    }


def parse_raw_rows(
    objects: list[dict], sort_key=itemgetter("object_key")
) -> list[dict]:
    """Return every raw row with its record and validation result, reading objects in `sort_key` order."""
    rows, seen_keys = [], set()
    for parsed_object in filter(None, map(read_object, sorted(objects, key=sort_key))):
        metadata = {
            name: parsed_object[name]
            for name in ("object_key", "modified_at", "source")
        }
        for pos, record in enumerate(parsed_object["records"], start=1):
            row = {**metadata, "pos": pos, "record": record, **validate_record(record)}
            if row["reason"] is None:
                row["reason"] = "duplicate" if key_of(row) in seen_keys else None
                seen_keys.add(key_of(row))
            rows.append(row)
    return rows


def get_valid_rows(
    objects: list[dict], sort_key=itemgetter("object_key")
) -> list[dict]:
    return [row for row in parse_raw_rows(objects, sort_key) if row["reason"] is None]


def filter_new_rows(incoming_rows: list[dict], existing_rows: list[dict]) -> list[dict]:
    existing_keys = set(map(key_of, existing_rows))
    return [row for row in incoming_rows if key_of(row) not in existing_keys]


def land(
    objects: list[dict], files: list[dict], runs: list[dict], bars: list[dict]
) -> list[dict]:
    """Return the Raw zone objects after upserting the inbox files and feed payloads by object key."""
    bodies = {
        f"source_dataset/{file['file_path']}": file["body"]
        for file in files
        if file["body"]
        and file["file_path"].endswith(".csv")
        and "/" not in file["file_path"]
    }
    bars_by_run = group_by(
        {(bar["run_id"], bar["seq"]): bar for bar in bars}.values(),
        itemgetter("run_id"),
    )
    for run in runs:
        if (run["tickers"] or "").replace(",", "").strip() and bars_by_run[
            run["run_id"]
        ]:
            records = [
                {
                    "date": f"{bar['bar_time']:%Y-%m-%d %H:%M:%S}",
                    "Name": bar["ticker"],
                    **{name: bar[name] for name in VALUES},
                }
                for bar in sorted(bars_by_run[run["run_id"]], key=itemgetter("seq"))
            ]
            key = f"source_api/feed_{run['started_at']:%Y%m%dT%H%M%SZ}_{run['run_id']}.json"
            bodies[key] = json.dumps({"records": records})
    landed_objects = [
        {"object_key": key, "modified_at": None, "body": body}
        for key, body in bodies.items()
    ]
    return [obj for obj in objects if obj["object_key"] not in bodies] + landed_objects


def parse_reply(reply: dict | None) -> tuple[str, list[dict]]:
    """Return the outcome and parsed records of a single vendor API call."""
    if reply is None or reply["status"] != 200:
        return "timeout" if reply is None or reply["status"] is None else "refused", []
    bars = (parse_json_object(reply["body"]) or {}).get("bars")
    records = []
    for bar in bars if isinstance(bars, list) else [None]:
        time_match = (
            re.fullmatch(r"(.{19})(Z|[+-]\d\d:\d\d)?", str(bar.get("time")))
            if isinstance(bar, dict)
            else None
        )
        if not time_match or not parse_timestamp(time_match[1], "T"):
            return "garbled", []
        records.append(
            {
                **bar,
                "date": parse_timestamp(time_match[1], "T"),
                "Name": reply["ticker"],
            }
        )
    return "ok" if records else "empty", records


def poll(runs: list[dict], replies: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the polling outcome for each requested ticker and the resulting Raw zone payloads."""
    replies_by_key = {(reply["run_id"], reply["ticker"]): reply for reply in replies}
    outcomes = []
    payloads = []
    for run in runs:
        tickers = list(
            filter(
                None,
                (
                    raw_ticker.strip().upper()
                    for raw_ticker in (run["tickers"] or "").split(",")
                ),
            )
        )
        parsed_replies = [
            parse_reply(replies_by_key.get((run["run_id"], ticker)))
            for ticker in tickers
        ]
        key = None
        if run_records := [
            record for _, records in parsed_replies for record in records
        ]:
            key = f"source_api/feed_{run['started_at']:%Y%m%dT%H%M%SZ}_{run['run_id']}.json"
            body = json.dumps({"records": run_records}, default=str)
            payloads.append({"object_key": key, "modified_at": None, "body": body})
        for pos, (ticker, (outcome, records)) in enumerate(
            zip(tickers, parsed_replies, strict=True), start=1
        ):
            dates = sorted(record["date"] for record in records) or [None]
            summary = {
                "bars": len(records),
                "first_date": dates[0],
                "last_date": dates[-1],
                "object_key": key,
            }
            outcomes.append(
                {**run, "pos": pos, "ticker": ticker, "outcome": outcome, **summary}
            )
    return outcomes, payloads


def sample_stddev(values: list[float]) -> float:
    mean = fsum(values) / len(values)
    return sqrt(fsum((value - mean) ** 2 for value in values) / (len(values) - 1))


def normalized_rsi(changes: list) -> float:
    gains = sum(change for change in changes if change > 0)
    losses = -sum(change for change in changes if change < 0)
    return float(gains / (gains + losses)) if losses else 1.0


def build_document(window: list[dict]) -> dict | None:
    """Build the curated document for the last of 21 staged rows, or None if any close or the 20-row volume is zero."""
    quote = window[-1]
    closes = [row["close"] for row in window]
    total_volume = sum(row["volume"] for row in window[1:])
    if 0 in closes or not total_volume:
        return None
    returns = [float(curr) / float(prev) - 1 for prev, curr in pairwise(closes)]
    return {
        **quote,
        **{name: float(quote[name]) for name in PRICES},
        "daily_return": returns[-1],
        "ma_5": float(sum(closes[-5:]) / 5),
        "ma_20": float(sum(closes[-20:]) / 20),
        "volatility_20": sample_stddev(returns),
        "rsi_14": 100
        * normalized_rsi([curr - prev for prev, curr in pairwise(closes[-15:])]),
        "volume_ratio": quote["volume"] * 20 / total_volume,
        "hl_range": float((quote["high"] - quote["low"]) / quote["close"]),
        "gap": float(quote["open"] / closes[-2] - 1),
    }


def documents(quotes: list[dict], skip=()) -> list[dict]:
    docs = []
    for rows in group_by(quotes, series_of).values():
        rows.sort(key=itemgetter("quote_date"))
        docs += (
            build_document(rows[n - 20 : n + 1])
            for n in range(20, len(rows))
            if key_of(rows[n]) not in skip
        )
    return list(filter(None, docs))


def replay_incremental_loads(
    quotes: list[dict], load_key=itemgetter("loaded_at")
) -> list[dict]:
    """Return the curated documents after replaying each load in order, inserting only documents with new keys."""
    curated = {}
    for rows in group_by(quotes, series_of).values():
        loaded_rows = []
        for load_time, new_rows in groupby(sorted(rows, key=load_key), load_key):
            loaded_rows += new_rows
            curated.update(
                {
                    key_of(row): {**row, "computed_at": load_time}
                    for row in documents(loaded_rows, skip=curated)
                }
            )
    return list(curated.values())


def current(models: list[dict]) -> dict:
    return max(models, key=itemgetter("trained_at", "model_id"))


def with_features(rows: list[dict]) -> list[dict]:
    return [
        dict(
            r,
            rsi_norm=r["rsi_14"] / 100,
            ma_ratio=r["ma_5"] / r["ma_20"],
            price_to_ma20=r["close"] / r["ma_20"],
        )
        for r in rows
        if r["ma_5"] and r["ma_20"]
    ]


def standardize(rows: list[dict], model: dict) -> np.ndarray:
    matrix = np.array([[row[name] for name in FEATURES] for row in rows]).reshape(-1, 8)
    return (matrix - model["means"]) / model["scales"]


def errors(inputs: np.ndarray, weights: list, biases: list) -> np.ndarray:
    outputs = inputs
    for layer in range(4):
        outputs = outputs @ np.array(weights[layer]) + biases[layer]
        outputs = np.where(outputs.real > 0, outputs, 0) if layer < 3 else outputs
    return ((outputs - inputs) ** 2).mean(axis=1)


def scores(rows: list[dict], model: dict) -> np.ndarray:
    return errors(standardize(rows, model), model["weights"], model["biases"])


def flag_anomalies(rows: list[dict], model: dict) -> list[dict]:
    """Add the score, threshold and anomaly flag to rows that already have features."""
    return [
        {
            **row,
            "score": score,
            "threshold": model["threshold"],
            "is_anomaly": score > model["threshold"],
        }
        for row, score in zip(rows, scores(rows, model).tolist(), strict=True)
    ]


def score_documents(rows: list[dict], model: dict) -> list[dict]:
    """Add the anomaly fields to each document, leaving them null if it can't be scored."""
    scored_rows = flag_anomalies(with_features(rows), model)
    return scored_rows + [
        {**row, "score": None, "threshold": None, "is_anomaly": None}
        for row in filter_new_rows(rows, scored_rows)
    ]


def posted_quote(element) -> dict:
    """Parse a posted quote into typed fields, using None for any field that fails validation."""
    raw_quote = element if isinstance(element, dict) else {}
    ticker = raw_quote.get("ticker")
    volume = number(raw_quote.get("volume"))
    prices = {name: number(raw_quote.get(name)) for name in PRICES}
    return {
        "ticker": (
            ticker if isinstance(ticker, str) and 1 <= len(ticker) <= 10 else None
        ),
        "date": parse_timestamp(raw_quote.get("date"), "T "),
        **{
            name: float(price) if price and price > 0 else None
            for name, price in prices.items()
        },
        "volume": (
            int(volume)
            if volume is not None and volume == int(volume) and 0 <= volume < 2**63
            else None
        ),
    }


def validate_batch(metadata: dict, raw_quotes) -> dict:
    if not isinstance(raw_quotes, list):
        return {**metadata, "status": "malformed", "quote_count": 0, "bad_quotes": 0}
    quotes = list(map(posted_quote, raw_quotes))
    invalid_count = sum(None in quote.values() for quote in quotes)
    status = "invalid" if invalid_count else "accepted" if quotes else "empty"
    return dict(
        metadata,
        status=status,
        quote_count=len(quotes),
        bad_quotes=invalid_count,
        sent=raw_quotes,
        quotes=quotes,
    )


def parse_posted_batches(requests: list[dict]) -> list[dict]:
    batches = []
    for request in sorted(
        {r["request_id"]: r for r in requests}.values(),
        key=itemgetter("received_at", "request_id"),
    ):
        data = (parse_json_object(request["body"], allow_nan=False) or {}).get("data")
        batches.append(
            validate_batch(
                request, data.get("quotes") if isinstance(data, dict) else None
            )
        )
    return batches


def parse_archived_batches(objects: list[dict]) -> list[dict]:
    archives = [
        obj for obj in objects if obj["object_key"].startswith("source_api/ingest_")
    ]
    sorted_archives = sorted(archives, key=itemgetter("modified_at", "object_key"))
    return [
        validate_batch(obj, (parse_json_object(obj["body"]) or {}).get("quotes"))
        for obj in sorted_archives
    ]


def extract_accepted_quotes(batches: list[dict]) -> list[dict]:
    return [
        {**batch, **quote, "pos": pos, "quote_date": quote["date"], "source": "ingest"}
        for batch in batches
        if batch["status"] == "accepted"
        for pos, quote in enumerate(batch["quotes"], start=1)
    ]


def points_by_ticker(curated: list[dict]) -> dict[str, list[dict]]:
    return group_by(
        sorted(curated, key=itemgetter("quote_date", "source")), itemgetter("ticker")
    )


def is_usable(history: list[dict]) -> bool:
    return len(history) == 20 and all(point["close"] > 0 for point in history)


def hot_features(quote: dict, history: list[dict]) -> dict | None:
    if not is_usable(history):
        return None
    closes = [point["close"] for point in [*history, quote]]
    returns = [curr / prev - 1 for prev, curr in pairwise(closes)]
    ma_5 = fsum(closes[-5:]) / 5
    ma_20 = fsum(closes[-20:]) / 20
    avg_volume = sum(point["volume"] for point in history) / 20
    return {
        **quote,
        "daily_return": returns[-1],
        "volatility_20": sample_stddev(returns),
        "rsi_norm": normalized_rsi(returns[-14:]),
        "rsi_14": 100 * normalized_rsi(returns[-14:]),
        "volume_ratio": quote["volume"] / avg_volume if avg_volume > 0 else 0.0,
        "hl_range": (quote["high"] - quote["low"]) / quote["close"],
        "gap": quote["open"] / closes[-2] - 1,
        "ma_5": ma_5,
        "ma_20": ma_20,
        "ma_ratio": ma_5 / ma_20,
        "price_to_ma20": quote["close"] / ma_20,
    }


def ingest(
    batches: list[dict], curated: list[dict], model: dict, origin: str | None = None
) -> tuple[list, list]:
    """Ingest batches in order and return the hot documents and receipts. `origin` overrides each batch's endpoint."""
    points = points_by_ticker(curated)
    docs_by_key = {}
    receipts = []
    for batch in batches:
        quotes, endpoint, prior_doc_count, processed = (
            extract_accepted_quotes([batch]),
            origin or batch["endpoint"],
            len(docs_by_key),
            [],
        )
        for chunk in (
            [quotes] if endpoint == "ingest_fast" else [[quote] for quote in quotes]
        ):
            results = flag_anomalies(
                list(
                    filter(
                        None,
                        (hot_features(q, points[q["ticker"]][-20:]) for q in chunk),
                    )
                ),
                model,
            )
            for result in results:
                history = [
                    point
                    for point in points[result["ticker"]]
                    if key_of(point) != key_of(result)
                ]
                insort(history, result, key=itemgetter("quote_date", "source"))
                points[result["ticker"]] = history
                docs_by_key[key_of(result)] = {**result, "origin": endpoint}
            processed += results
        if quotes:
            counts = {
                "received": len(quotes),
                "processed": len(processed),
                "ignored": len(quotes) - len(processed),
            }
            anomaly_count = sum(result["is_anomaly"] for result in processed)
            counts |= {
                "anomalies": anomaly_count,
                "new_documents": len(docs_by_key) - prior_doc_count,
            }
            receipts.append({**batch, **counts, "documents": processed})
    return list(docs_by_key.values()), receipts
