"""Generate small synthetic tables that exercise the boundary conditions of the business rules.

Timestamps fall on, just before and just after window boundaries and deadlines, and some precede
1970. Each table is skewed so that one hot key holds a third of the rows. Some fields are null or
misspelled, and many lines are deliberately corrupted.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_arrow_table
from tillstream.sources.tables import SCHEMAS, table_path

MICROS_PER_SECOND = 1_000_000
# Midnight at UTC+8, on the day of a daylight saving time transition.
START_EPOCH_SECONDS = int(datetime(2025, 3, 9, 16, tzinfo=timezone.utc).timestamp())
MAX_ID = 2**63 - 1
EDGE_CASE_NUMBERS = [
    "",
    " 7",
    "7 ",
    "7\n",
    "+007",
    "-0",
    "1.0",
    "1e3",
    '"7"',
    "٧",
    "-",
    "0" * 300 + "7",
]
EDGE_CASE_NUMBERS += map(
    str, [2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63, -(2**63), -(2**63) - 1]
)
INVALID_TIMESTAMPS = [
    "31/02/2025:10:00:00",
    "09/03/2025:24:00:00",
    "09/03/2025:10:00:60",
    "9/Mar/2025:1:0",
]
INVALID_TIMESTAMPS += [
    "31/12/1969:23:59:59",
    "01/01/1970:00:00:00",
    "01/01/2100:00:00:00",
]


def write_rows(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write a Parquet table to ``data_dir``. Timestamps are microseconds since the epoch."""
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows), table_path(data_dir, table_name)
    )


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate all edge-case tables and write them to ``data_dir``."""
    generator = _TableGenerator(seed)
    tables = {
        "feed_lines": generator.numbered(generator.feed_lines()),
        "access_lines": generator.numbered(generator.access_lines()),
        "behavior_topic": generator.topic_records(),
        "behavior_events": generator.numbered(generator.behaviors()),
        "page_requests": generator.numbered(generator.requests()),
        "ad_clicks": generator.numbered(generator.clicks()),
        "app_events": generator.app_events(),
        "login_events": generator.numbered(generator.logins()),
        "order_events": generator.numbered(generator.orders()),
        "receipt_events": generator.numbered(generator.receipts()),
        "click_reviews": [
            (generator.randrange(30), generator.field(True, False)) for _ in range(40)
        ],
    }
    for table_name, rows in tables.items():
        write_rows(data_dir, table_name, rows)


class _TableGenerator(random.Random):
    def field(self, *values):
        """Return a random value, forcing the first a third of the time and occasionally null."""
        if self.random() < 0.03:
            return None
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def key(self, count: int):
        return self.field(7, -5, MAX_ID, *range(count))

    def time(self, offset_seconds: int):
        if self.random() < 0.02:
            return self.choice([None, None, 0, -1, -3_600 * MICROS_PER_SECOND])
        return (START_EPOCH_SECONDS + offset_seconds) * MICROS_PER_SECOND + self.choice(
            [0] * 8 + [-1, 1, 500_000]
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Duplicate some rows, prepend arrival sequence numbers with uneven gaps, and shuffle."""
        numbered_rows, seq = [], -40
        for row in rows:
            for _ in range(2 if self.random() < 0.05 else 1):
                seq += self.choice([1, 1, 2, 10**9])
                numbered_rows.append((seq, *row))
        self.shuffle(numbered_rows)
        return numbered_rows

    def behaviors(self) -> list[tuple]:
        event_types = (
            "pv",
            "pv",
            "cart",
            "cart",
            "buy",
            "buy",
            "fav",
            "PV",
            "pv ",
            "",
            "a,b",
        )
        rows = []
        for _ in range(900):
            day = self.choice([0, 0, 1, 1, 2, 6, 7, 8])
            event_time = self.time(
                day * 86_400 + self.choice([0, 1, 2, 6, 12, 13, 18, 96]) * 300
            )
            rows.append(
                (
                    self.key(25),
                    self.key(8),
                    self.field(1, 2, -3),
                    self.field(*event_types),
                    event_time,
                )
            )
        return rows

    def requests(self) -> list[tuple]:
        urls = (
            "/",
            "/a",
            "/A",
            "/a/",
            "/s.css",
            "/s.CSS",
            "/s.js",
            "/s.js?v=7",
            "/￮",
            "/😀",
            "",
        )
        delays = [0] * 9 + [1, 2, 5, 30, 60, 61, 66, 600, 656, 661, 666, 1_800]
        rows, arrival_seconds = [], 0
        for _ in range(500):
            arrival_seconds += (
                1_800 if self.random() < 0.01 else self.choice([0, 1, 4, 5])
            )
            event_time = self.time(arrival_seconds - self.choice(delays))
            ip = self.field(*"abcdef")
            method = self.field("GET", "GET", "GET", "POST", "get")
            rows.append(
                (ip, self.field("-", "u1"), event_time, method, self.field(*urls))
            )
        return rows

    def clicks(self) -> list[tuple]:
        rows = []
        for _ in range(800):
            user_ad = (7, 7) if self.random() < 0.5 else (self.key(25), self.key(2))
            event_time = self.time(self.randrange(-40, 40) * self.choice([1, 1, 100]))
            rows.append(
                (
                    *user_ad,
                    self.field("north", "南", ""),
                    self.field("x", "y"),
                    event_time,
                )
            )
        click_cap_keys = [(100, 1)] * 100 + [(130, 1)] * 120
        return rows + [
            (*user_ad, "north", "x", (START_EPOCH_SECONDS + 9) * MICROS_PER_SECOND)
            for user_ad in click_cap_keys
        ]

    def app_events(self) -> list[tuple]:
        event_types = ("view", "view", "download", "install", "uninstall", "Uninstall")
        rows = []
        for _ in range(400):
            device_id = self.field(*map(str, range(50)))
            event_time = self.time(self.randrange(12) * 5)
            rows.append(
                (
                    device_id,
                    self.field(*event_types),
                    self.field("store", "chat", ""),
                    event_time,
                )
            )
        return rows + rows[:30]

    def logins(self) -> list[tuple]:
        outcomes = ("fail", "fail", "fail", "success", "success", "locked", "FAIL")
        rows, arrival_seconds = [], 0
        for index in range(700):
            arrival_seconds += self.choice([0, 0, 0, 1, 1, 2])
            event_time = self.time(
                arrival_seconds - self.choice([0] * 9 + [1, 2, 3, 20])
            )
            if 200 <= index < 400:
                rows.append((7, "attacker", "fail", event_time))
            else:
                user_id = self.key(3 if index < 500 else 25)
                rows.append(
                    (
                        user_id,
                        self.field("gateway", "home", ""),
                        self.field(*outcomes),
                        event_time,
                    )
                )
        linked_user_ids = self.sample(range(100, 140), 40)
        for position, user_id in enumerate(linked_user_ids):
            rows += [
                (
                    user_id,
                    f"farm{position + step}",
                    "success",
                    self.time(arrival_seconds),
                )
                for step in (0, 1)
            ]
        return rows

    def orders(self) -> list[tuple]:
        payment_delays = [-61, -60, -1, 0, 0, 5, 899, 900, 901, 960, 961, 2_000]
        event_types = ("pay", "pay", "pay", "create", "modify", "Pay")
        rows = []
        for _ in range(300):
            order_id = self.key(200)
            created_seconds = self.randrange(12) + self.choice([0, 0, 60, 900])
            if self.random() < 0.9:
                rows.append((order_id, "create", None, self.time(created_seconds)))
            event_time = self.time(created_seconds + self.choice(payment_delays))
            rows.append(
                (order_id, self.field(*event_types), self.transaction(), event_time)
            )
        self.shuffle(rows)
        return rows

    def receipts(self) -> list[tuple]:
        time_offsets = [
            self.randrange(-5, 20) + self.choice([0, 0, 60, 900, 960])
            for _ in range(250)
        ]
        return [
            (self.transaction(), self.field("card", "bank"), self.time(offset))
            for offset in time_offsets
        ]

    def transaction(self):
        return self.field("pending", "", *[f"t{i}" for i in range(70)])

    def line(self, row: tuple) -> str:
        *values, event_time = row
        values = ["" if value is None else str(value) for value in values]
        seconds = "" if event_time is None else str(event_time // MICROS_PER_SECOND)
        corruption_draw = self.random()
        if corruption_draw < 0.06:
            values[self.randrange(len(values))] = self.choice(EDGE_CASE_NUMBERS)
        elif corruption_draw < 0.09:
            seconds = self.choice(
                [seconds + "000", "-0", "+0" + seconds, "4102444800", " 5"]
            )
        text = ",".join([*values, seconds])
        corrupted_variants = [
            "",
            text[:3],
            text + ",extra,",
            text + "\r",
            text.replace(",", ";"),
        ]
        return self.choice(corrupted_variants) if corruption_draw > 0.95 else text

    def feed_lines(self) -> list[tuple]:
        feeds = {
            "behavior": self.behaviors(),
            "ad_click": self.clicks(),
            "login": self.logins(),
            "order": self.orders(),
            "receipt": self.receipts(),
            "Login": self.logins()[:5],
        }
        return [
            (feed, f"part-{self.randrange(90):02}.csv", self.line(row))
            for feed, rows in feeds.items()
            for row in rows
        ]

    def access_lines(self) -> list[tuple]:
        lines = []
        for ip, user, event_time, method, url in self.requests():
            timestamp_text = self.choice(INVALID_TIMESTAMPS)
            if event_time is not None and self.random() < 0.93:
                timestamp_text = f"{datetime.fromtimestamp(event_time // MICROS_PER_SECOND, timezone.utc):%d/%m/%Y:%H:%M:%S}"
            text = " ".join(
                part or ""
                for part in (ip, user, "-", timestamp_text, "+0800", method, url)
            )
            corrupted_variants = [
                "",
                text[:20],
                text + " HTTP/1.1",
                " " + text,
                text.replace(" ", "\t"),
            ]
            lines.append(
                (self.choice(corrupted_variants) if self.random() < 0.06 else text,)
            )
        return lines

    def topic_records(self) -> list[tuple]:
        undecodable_payloads = [None, b"7,7,1,p\xff,5", b"7,7,1,\xed\xa0\x80,5"]
        records = []
        for offset, *row in self.numbered(self.behaviors()):
            payload = (
                self.choice(undecodable_payloads)
                if self.random() < 0.03
                else self.line(row).encode()
            )
            record = (
                self.choice([0, 0, 1, 5]),
                offset,
                START_EPOCH_SECONDS * MICROS_PER_SECOND + offset,
                payload,
            )
            records += [record] * self.choice([1] * 9 + [3])
        return records
