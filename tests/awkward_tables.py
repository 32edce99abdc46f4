"""Generate small random input tables with many ties, boundary cases and invalid values.

All data is synthetic, including the malformed messages. It is skewed so that one ticker has over a
third of the rows, and timestamps use coarse intervals around midnight so that ties are frequent.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.builders import at, make_message, write_table

TICKERS = ["HOT"] * 5 + ["AAA", "BBB", "CCC", "aaa", " BBB", "", "Ｚ", "😀"]
LABELS = ["Bullish"] * 6 + [
    "Strong Bullish",
    "Bearish",
    "Strong Bearish",
    "Mixed / Neutral",
    "up",
]
SAMPLE_WORDS = (
    "rally RALLY Plunge, (fraud) soars!! good BAD faint very slightly Sharply not isn't never but "
    "BUT raised guidance cut beats estimates short squeeze fair play shares ?? ? x 42 ÉCLAT é. --- "
    "sell-off :) 😀😀"
).split()
WHITESPACE_SEPARATORS = [" "] * 8 + [
    "  ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{LINE SEPARATOR}",
]
LEXICON = [
    ("good", 0.5),
    ("good", 1.9),
    ("good", None),
    ("bad", -2.5),
    ("bad", math.nan),
    ("faint", 0.1),
    ("shares", 0.0),
    ("rally", -1.0),
    ("never", -0.4),
    ("but", 0.3),
    ("éclat", 2.1),
    ("fair play", 0.0),
    ("fair", 1.3),
    ("cut", -1.1),
    ("Very", 3.0),
    ("42", math.inf),
    (":)", 1.0),
    ("", 1.0),
    (None, 2.0),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe",
    b"[]",
    b"{}",
    b"null",
    b'{"ticker": "HOT", "time',
]


class _RandomDataGenerator(random.Random):
    def often(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def ticker(self):
        return self.choice(TICKERS)

    def time(self, step_seconds=30):
        midnight = self.choice(
            [at("00:00", 12)] * 4 + [at("00:00", 13), at("04:00", 13)]
        )
        jitter_micros = self.often(0, -1000, 1000) if step_seconds < 60 else 0
        seconds = step_seconds * self.randint(-12, 30)
        return midnight + timedelta(seconds=seconds, microseconds=jitter_micros)

    def number(self, *candidates):
        return self.often(
            float(self.choice(candidates)), None, math.nan, math.inf, 0.0, -1.0
        )

    def text(self):
        words = [
            self.choice(SAMPLE_WORDS) + self.choice(WHITESPACE_SEPARATORS)
            for _ in range(self.randint(0, 12))
        ]
        duplicate_text = self.choice(
            ["Shares rally", "shares  RALLY ", "raised guidance cut"]
        )
        return self.often(
            self.choice(["".join(words)] * 3 + [duplicate_text]), None, "", " \n"
        )

    def prices(self):
        if self.random() < 0.9:
            return {
                "open": 10.0,
                "high": 12.0,
                "low": 9.0,
                "close": self.number(10, 10, 10.5, 11),
            }
        return {
            name: self.number(9, 10, 13) for name in ("open", "high", "low", "close")
        }

    def event(self):
        ticker = self.often(self.ticker(), None)
        timestamp = self.often(self.time(), None)
        return {"ticker": ticker, "timestamp": timestamp}

    def quote(self):
        volume = self.often(100, None, -5, 3_000_000_000)
        momentum = self.number(0, 1.25, -1.25, 5, -7.5)
        return {
            **self.event(),
            **self.prices(),
            "volume": volume,
            "momentum_pct": momentum,
        }

    def news(self):
        return {
            **self.event(),
            "headline": self.text(),
            "summary": self.text(),
            "publisher": self.choice(["Wire", " wire ", "Tape", "", None, "Unknown"]),
            "link": self.often(f"https://news.example/{self.randint(1, 40)}", "", None),
        }

    def signal(self):
        start = self.time(60)
        return {
            "ticker": self.ticker(),
            "window_start": start,
            "window_end": start + timedelta(minutes=5),
            "avg_sentiment": self.number(0, 0.15, -0.15, 0.125, -0.5, 0.9, -0.001),
            "last_close": self.number(10, 1234.505),
            "avg_momentum_pct": self.number(1.25, -1.25, 4.375, 5, -8),
            "signal": self.choice(LABELS),
        }

    def bar(self):
        polled_at = self.time(60)
        return {
            "ticker": self.ticker(),
            "polled_at": polled_at,
            "bar_ts": polled_at - timedelta(minutes=self.randint(0, 3)),
            "session_date": self.time().date(),
            **self.prices(),
            "volume": self.number(100, 12.9, -12.9, 3e9, 1e19),
        }

    def article(self):
        fields = {
            "id": self.often(f"a{self.randint(1, 70)}", None, "", 7),
            "title": self.text(),
            "summary": self.often(self.text(), True),
            "provider": self.often({"displayName": "Wire"}, "Wire", None, {}, [1]),
            "canonicalUrl": self.often(
                {"url": f"https://news.example/{self.randint(1, 40)}"}, ""
            ),
        }
        fields = {name: value for name, value in fields.items() if self.random() < 0.9}
        nested = {
            "id": "outer",
            "title": "outer",
            "content": self.often(fields, None, "x", {}),
        }
        return self.often(
            self.choice([fields, nested]), None, "advert", 3, [fields], '{"id":"s"}'
        )

    def poll(self):
        payload = json.dumps([self.article() for _ in range(self.randint(0, 4))])
        payload = self.often(
            payload, None, "", payload[:-2], f"{payload} x", '{"id": "a1"}'
        )
        return {
            "ticker": self.ticker(),
            "polled_at": self.time(60),
            "articles": payload,
        }

    def previous_close(self):
        fetched_at = self.time() - timedelta(hours=self.choice([0, 0, 12]))
        session_key = {"ticker": self.ticker(), "session_date": self.time().date()}
        return {
            **session_key,
            "fetched_at": fetched_at,
            "prev_close": self.number(10, 8),
        }

    def as_message(self, fields: dict):
        def serialize_timestamp(timestamp: datetime) -> str:
            non_utc = timestamp.astimezone(timezone(timedelta(hours=-5, minutes=-30)))
            return self.often(
                timestamp, non_utc, timestamp.replace(tzinfo=None)
            ).isoformat()

        if self.random() < 0.1:
            fields[self.choice(list(fields))] = self.choice(
                ["n/a", "1.5", 12, True, None]
            )
        payload = json.dumps(
            fields, default=serialize_timestamp, ensure_ascii=self.random() < 0.5
        )
        value = self.often(payload, f"[{payload}]", f"{payload} x", *MALFORMED_PAYLOADS)
        metadata = {
            "partition_no": self.randint(0, 1),
            "record_offset": self.randint(0, 300),
        }
        return {**make_message(0, value), **metadata, "appended_at": self.time()}


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write all input tables to `data_dir`."""
    generator = _RandomDataGenerator(seed)
    table_specs = {
        "price_bars": (generator.bar, 500),
        "previous_closes": (generator.previous_close, 40),
        "news_polls": (generator.poll, 120),
        "market_quotes": (generator.quote, 600),
        "market_news": (generator.news, 300),
        "signal_history": (generator.signal, 400),
        "quote_messages": (lambda: generator.as_message(generator.quote()), 400),
        "news_messages": (lambda: generator.as_message(generator.news()), 250),
        "signal_messages": (lambda: generator.as_message(generator.signal()), 600),
    }
    for name, (make_row, row_count) in table_specs.items():
        rows = [make_row() for _ in range(row_count)]
        rows += generator.choices(rows, k=row_count // 10)
        seq_numbers = generator.sample(range(-1000, 2**40), len(rows))
        rows = [{**row, "seq": seq} for row, seq in zip(rows, seq_numbers, strict=True)]
        exact_duplicates = rows[:20] if name in ("price_bars", "signal_history") else []
        write_table(data_dir, name, rows + exact_duplicates)

    label_values = ["bullish", "bearish", "neutral", "Bullish", None]
    labels = [(i, generator.text(), generator.choice(label_values)) for i in range(150)]
    write_table(data_dir, "headline_labels", labels)
    write_table(
        data_dir, "documents", [(doc_id, generator.text()) for doc_id in range(100)]
    )
    write_table(
        data_dir,
        "base_lexicon",
        [(line_no, *entry) for line_no, entry in enumerate(LEXICON)],
    )
    write_table(
        data_dir, "watchlist", zip(["HOT", "HOT", "AAA", "BBB", "ccc", "😀", "GONE"])
    )
