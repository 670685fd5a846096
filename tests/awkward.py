"""Generators for a small, complete set of feeds covering edge cases and data quality issues.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodtape.schemas import FEED_SCHEMAS

FIRST_DAY = datetime(2025, 4, 1)
DAYS = 150
EDGE_CASE_SYMBOLS = [
    "",
    " PAD ",
    "pad",
    'QUO"TE,COMMA',
    "LINE\nBREAK",
    "CR\r\nLF",
    "BACK\\SLASH",
    "Ｚ-USD",
    "🪙-USD",
    "null",
]
SYMBOLS = [
    "HOT",
    "TWIN",
    "FLAT",
    "BLANK",
    "ONE",
    "ENDED",
    "EARLY",
    "UNTRACKED",
    *EDGE_CASE_SYMBOLS,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_feed(path: Path, feed_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named feed's schema."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, FEED_SCHEMAS[feed_name].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_feeds(folder: Path, **feeds: list[tuple]) -> str:
    """Write every feed to ``folder``. Omitted feeds are written as empty tables."""
    for feed_name in FEED_SCHEMAS:
        write_feed(folder / f"{feed_name}.parquet", feed_name, feeds.get(feed_name, []))
    return str(folder)


def generate_edge_case_feeds(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tracked_symbols = [symbol for symbol in SYMBOLS if symbol != "UNTRACKED"] + [
        "HOT",
        "HOT",
        "NEW",
        "NEVER",
        "NEVER",
    ]
    return {
        "price_bars": _generate_deliveries(rng, _generate_price_histories(rng)),
        "price_updates": _generate_deliveries(rng, _generate_price_updates(rng)),
        "price_downloads": [
            _generate_download(rng, download_id)
            for download_id in rng.sample(range(500), 120)
        ],
        "sentiment_feed": _generate_sentiment_feed(rng),
        "sentiment_payloads": [
            _generate_payload(rng, payload_id)
            for payload_id in rng.sample(range(500), 90)
        ],
        "tracked_symbols": [(symbol, None, None) for symbol in tracked_symbols],
        "watchlists": [
            _generate_watchlist(rng, watchlist_id) for watchlist_id in range(60)
        ],
        "audit_log": _generate_audit_log(rng),
    }


def simulate_market(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate dirty bars and scores with a learnable signal: volatility varies by symbol and sentiment tracks prices."""
    rng, days = random.Random(seed), range(-150, DAYS)
    market_factor = {day: rng.gauss(0, 1) for day in days}
    bars, scores, sentiment = [], [], 0.0
    for day in days:
        sentiment = 0.9 * sentiment + market_factor[day]
        scores.append(
            (
                str(_epoch_seconds(day)),
                _maybe_inject_anomaly(
                    rng, 0.03, [None, "-5"], str(round(50 + 9 * sentiment))
                ),
            )
        )
    for symbol_index in range(30):
        price = 100.0
        volatility = rng.uniform(0.002, 0.06)
        for day in days:
            price *= math.exp(
                volatility * (0.7 * market_factor[day] + rng.gauss(0, 0.7))
            )
            bars.append(_generate_bar(rng, f"S{symbol_index}", day, price, dirt=0.005))
    return {"price_bars": _generate_deliveries(rng, bars), "sentiment_feed": scores}


def _day_at_offset(offset: int) -> datetime:
    return FIRST_DAY + timedelta(offset)


def _epoch_seconds(day_offset: int) -> int:
    return int(_day_at_offset(day_offset).replace(tzinfo=UTC).timestamp())


def _maybe_inject_anomaly(
    rng: random.Random, probability: float, anomalies: list, default
):
    return rng.choice(anomalies) if rng.random() < probability else default


def _generate_bar(
    rng: random.Random, symbol: str, day: int, price: float, dirt: float = 0.04
) -> tuple:
    bad_prices = [None, None, math.nan, math.inf, -math.inf, 0.0, -price, price * 10]
    prices = [
        _maybe_inject_anomaly(rng, dirt, bad_prices, price * factor)
        for factor in (0.995, 1.01, 0.99, 1)
    ]
    return (
        symbol,
        day,
        *prices,
        _maybe_inject_anomaly(
            rng, 3 * dirt, [None, 0, -5, 1000, 10**15], rng.randrange(10**7)
        ),
    )


def _generate_price_histories(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.03) for _ in range(DAYS)]
    bars = [
        _generate_bar(rng, "ONE", 20, 5.0, dirt=0),
        _generate_bar(rng, "EARLY", -2000, 5.0),
        _generate_bar(rng, "HOT", -400, 5.0),
    ]
    bars += [
        ("FLAT", day, 0.1, 0.1, 0.1, 0.1, 1000)
        for day in range(DAYS)
        if day not in (50, 51, 140)
    ]
    bars += [("BLANK", day, None, None, None, None, None) for day in range(100, 112)]
    for symbol in ["HOT", "ENDED", "UNTRACKED", *EDGE_CASE_SYMBOLS]:
        price = 10 ** rng.uniform(-5, 4)
        for day in range(
            rng.randrange(30), 45 if symbol == "ENDED" else DAYS - rng.choice([0, 0, 4])
        ):
            price *= 1 + market_returns[day] + rng.gauss(0, 0.015)
            if day in (50, 51, 140) or rng.random() < 0.05:
                continue
            bars.append(
                _generate_bar(
                    rng,
                    symbol,
                    day,
                    price,
                    dirt=0.04 if day < 55 or len(symbol) > 5 else 0,
                )
            )
            if symbol == "HOT":
                bars += [
                    _generate_bar(rng, symbol, day, price, dirt=0) for _ in range(6)
                ]
                bars.append(
                    _generate_bar(
                        rng, "TWIN", day, 2 * price * rng.gauss(1, 0.001), dirt=0
                    )
                )
            elif rng.random() < 0.1:
                bars.append(_generate_bar(rng, symbol, day, price * 1.001, dirt=0))
    return bars


def _generate_price_updates(rng: random.Random) -> list[tuple]:
    days = [-400, -399, 50, *range(DAYS - 8, DAYS + 12)]
    unchanged_bars = [("FLAT", day, 0.1, 0.1, 0.1, 0.1, 1000) for day in range(5)] + [
        ("BLANK", 100, *[None] * 5)
    ]
    updated_symbols = [
        symbol for symbol in SYMBOLS if symbol not in ("FLAT", "TWIN")
    ] + ["NEW"]
    return unchanged_bars + [
        _generate_bar(
            rng, rng.choice(updated_symbols), rng.choice(days), rng.uniform(1, 2), 0.1
        )
        for _ in range(400)
    ]


def _generate_deliveries(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    """Generate deliveries that arrive early, late or exactly on a deadline; ``seq`` only roughly follows ``landed_at``."""
    rows = []
    for index, (symbol, day, *values) in enumerate(bars):
        delay_hours = _maybe_inject_anomaly(
            rng, 0.15, [-120, 0, 48, 72, 71.9999, 96, 900], 24
        )
        date = _maybe_inject_anomaly(
            rng,
            0.03,
            [None, _day_at_offset(day) + timedelta(hours=23, minutes=59)],
            _day_at_offset(day),
        )
        seq = (int(24 * day + delay_hours) + rng.randrange(30)) * 10**5 + index
        rows += [
            (
                seq,
                symbol,
                date,
                *values,
                _day_at_offset(day) + timedelta(hours=delay_hours),
            )
        ] * _maybe_inject_anomaly(rng, 0.03, [2, 3], 1)
    rng.shuffle(rows)
    return rows


def _generate_download(rng: random.Random, download_id: int) -> tuple:
    header = [
        "Date",
        *rng.sample(
            ["Open", "High", "Low", "Close", "Close", "Volume", "Adj Close", "close"], 5
        ),
    ]
    bad_dates = [
        "2025-02-30",
        "2025-4-1",
        "0000-01-01",
        "2025-04-03T00",
        "2025-04-03 9:00",
        " 2025-04-03",
        "Ticker",
    ]
    bad_fields = [
        "",
        " 1",
        "1 ",
        "NaN",
        "inf",
        "1e999",
        "+.5",
        "5.",
        "-1E-3",
        "1d",
        "0x1F",
        "٣",
        "9" * 19,
        "1,2",
    ]
    lines = [header]
    for _ in range(rng.choice([0, 12, 25])):
        date = _maybe_inject_anomaly(
            rng, 0.15, bad_dates, f"{_day_at_offset(rng.randrange(40, 60)):%Y-%m-%d}"
        )
        field_count = _maybe_inject_anomaly(rng, 0.1, [0, 2], 5)
        lines.append(
            [
                date,
                *(
                    _maybe_inject_anomaly(
                        rng, 0.15, bad_fields, str(rng.randrange(1, 999))
                    )
                    for _ in range(field_count)
                ),
            ]
        )
    body = "".join(",".join(line) + rng.choice(["\n", "\r\n"]) for line in lines)
    body = _maybe_inject_anomaly(
        rng,
        0.3,
        [None, "", body[:-1], body[: len(body) // 2], "<html>down</html>"],
        body,
    )
    error = _maybe_inject_anomaly(rng, 0.45, ["", "timed out"], None)
    return (
        download_id,
        rng.randrange(3),
        rng.choice(SYMBOLS[:12]),
        FIRST_DAY,
        error,
        body,
    )


def _generate_sentiment_feed(rng: random.Random) -> list[tuple]:
    rows = [("0", "5"), ("1743465600\n", "7"), ("1743465600", "7\n")]
    score = 50
    for day in range(-10, DAYS + 6):
        score = min(max(score + rng.randint(-12, 12), 0), 100)
        for duplicate_index in range(_maybe_inject_anomaly(rng, 0.2, [0, 2, 3], 1)):
            timestamp = _maybe_inject_anomaly(
                rng,
                0.05,
                [
                    None,
                    "",
                    f"{_epoch_seconds(day)}000",
                    str(_epoch_seconds(day) + 86399),
                ],
                str(_epoch_seconds(day)),
            )
            value = _maybe_inject_anomaly(
                rng,
                0.08,
                [None, "4.5", "+4", " 4", "-3", "250", "007"],
                str(score + duplicate_index % 2),
            )
            rows.append((timestamp, value))
    return rows


def _generate_payload(rng: random.Random, payload_id: int) -> tuple:
    day = rng.randrange(10, DAYS, 2)
    limit = rng.choice([0, 1, 2, 7])
    days = [day - days_ago for days_ago in range(limit or day)] + [day] * rng.randrange(
        2
    )
    rng.shuffle(days)
    value_type = rng.choice([str, int])
    records = [
        {
            "value": value_type(rng.randrange(-2, 103)),
            "timestamp": value_type(_epoch_seconds(d)),
            "Value": "x",
        }
        for d in days
    ]
    bad_records = [
        None,
        5,
        [],
        {},
        {"value": 1.5, "timestamp": 1},
        {"value": True, "timestamp": "1"},
        {"value": "1"},
    ]
    records += _maybe_inject_anomaly(
        rng, 0.15, [[record] for record in bad_records], []
    )
    body = json.dumps(
        {"name": "mood", "data": records, "notes": {"data": []}},
        indent=rng.choice([None, 2]),
    )
    bad_bodies = [
        None,
        "",
        "null",
        body[:-1],
        body + "}",
        body + body,
        f"[{body}]",
        body.replace('"', "'"),
    ]
    bad_bodies.append('{"data": []}')
    status = _maybe_inject_anomaly(rng, 0.1, [None, 503], 200)
    return (
        payload_id,
        _day_at_offset(day),
        limit,
        status,
        _maybe_inject_anomaly(rng, 0.25, bad_bodies, body),
    )


def _generate_watchlist(rng: random.Random, watchlist_id: int) -> tuple:
    symbols = rng.choices(
        [*SYMBOLS, "HOT", "HOT", "HOT", "NEVER", None], k=rng.choice([1, 1, 2, 4, 25])
    )
    symbols = _maybe_inject_anomaly(
        rng, 0.2, [None, [], [None], ["HOT", "TWIN"]], symbols
    )
    lookback = rng.choice([None, 0, -3, 1, 5, 90, 365, 2**31 - 1])
    return watchlist_id, None, symbols, lookback, rng.choice([-1, 0, 7, 30, 90, 400])


def _generate_audit_log(rng: random.Random) -> list[tuple]:
    run_times = [
        datetime(2026, 1, 2, 6),
        *(_day_at_offset(day) + timedelta(seconds=day) for day in range(40)),
    ]
    rules = ["a", "A", "Ä", "🪙"]
    issue_counts = [0, 0, 0, -1, 1, 7]
    return [
        (
            rng.choice(rules),
            rng.randrange(3),
            rng.choice(issue_counts),
            rng.choice(run_times),
        )
        for _ in range(200)
    ]
