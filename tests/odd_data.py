"""A small synthetic dataset of edge cases, including intentionally malformed lines and bytes.

Low-cardinality IDs and coarse timestamps produce frequent ties and boundary values: gaps of exactly 30 minutes,
lags of exactly 10 minutes and completions after exactly 4 hours. The data is skewed: one user and one movie
each account for about a third of the events.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from cinetally.schema import EVENT_COLUMNS, EVENT_TYPES
from tests.support import as_json, event, make_file_lines, make_message, write_dataset

INT_MAX = 2**31 - 1
USERS = [7] * 8 + list(range(1, 13)) + [0, -5, INT_MAX, None]
MOVIES = [3] * 7 + list(range(1, 12)) + [0, -INT_MAX - 1, INT_MAX, None]
TYPES = [
    *EVENT_TYPES * 4,
    *["view"] * 8,
    "VIEW",
    "view ",
    "",
    "再生",
    "\U0001f3ac",
    "\uff56iew",
    'a"b\\c\n',
    None,
]
DURATIONS = [None, None, 30, 60, 600, 1800, 7200, 29, 7201, 0, -4, INT_MAX]
RATINGS = [None] * 5 + [1, 2, 3, 4, 5, 0, -1, 10]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "1743379199938",
    "14/03/2025 20:31",
    "2025-02-30T10:15:00",
    "2025-03-12T24:00:00",
    "2025-03-09",
    "2025-03-09T02:30:00",
    "1969-12-31T23:59:59.999999",
    "1970-01-01T00:00:00Z",
    "0100-06-01T00:00:00",
    "1582-10-10T12:00:00",
    "9998-12-31T23:59:59-05:00",
]
MALFORMED_PAYLOADS = [
    "",
    " \t",
    "{}",
    "null",
    "17",
    "bad gateway",
    '{"event_id": "cut", "user_id": 4, "event_type": "vi',
    '{"event_id": 12, "user_id": "7", "movie_id": 4.5, "timestamp": 1743379199938, "rating": true}',
    '{"event_id": "big", "user_id": 90000000000, "Rating": 3, "player": {"rating": 1}, "tags": [1]} ',
]
TIME_OFFSETS = [
    timedelta(microseconds=1),
    *(timedelta(minutes=minutes) for minutes in (0, 0, 1, 10, 30, 30, 240)),
]


def write_edge_case_dataset(data_dir: Path) -> str:
    rng = random.Random(5)
    days = (2, 3, 4, 9, 10, 11, 17, 23, 24, 30)
    base_times = [
        datetime(2025, 3, day, hour, tzinfo=UTC) for day in days for hour in (0, 20)
    ]
    history = [_event(rng, _random_timestamp(rng, base_times)) for _ in range(1200)]
    history += [
        event(
            9,
            2,
            "pause",
            base_times[5] + timedelta(seconds=3 * step),
            event_id=f"b{step}",
        )
        for step in range(45)
    ]
    history += [
        *rng.choices(history, k=150),
        *[history[0]] * 40,
        *[dict.fromkeys(EVENT_COLUMNS)] * 3,
    ]

    lines = []
    for file_index, file_name in enumerate(
        ["a.json", "B.json", "_late 100%+ü*=~.json", "a.json.bak"]
    ):
        payloads = (
            rng.choices(history, k=40)
            + [_event(rng, _random_timestamp(rng, base_times)) for _ in range(60)]
            + MALFORMED_PAYLOADS
        )
        payloads += [
            event(event_id="typo") | {field: value}
            for field in ("duration", "rating")
            for value in ("", 4.5)
        ]
        lines += make_file_lines(
            file_name,
            rng.sample(payloads, len(payloads)),
            base_times[10 + file_index // 2],
        )
    lines += [
        line | {"file_name": "B again.json"}
        for line in lines
        if line["file_name"] == "B.json"
    ]
    return write_dataset(data_dir, history, lines, make_edge_case_messages())


def make_edge_case_messages() -> list[dict]:
    """Return edge-case topic messages in arrival order."""
    rng = random.Random(6)
    base_times = [
        datetime(2025, 3, 30, 20, tzinfo=UTC) + timedelta(hours=hours)
        for hours in (0, 3, 15, 23, 25, 25)
    ]
    arrivals = []
    for _ in range(900):
        event_time = _random_timestamp(rng, base_times)
        is_malformed = rng.random() < 0.05
        payload = (
            rng.choice([*MALFORMED_PAYLOADS, None, b"\x1f\x8b\xff"])
            if is_malformed
            else _event(rng, event_time)
        )
        arrivals += [
            (event_time + rng.choice([*TIME_OFFSETS, -TIME_OFFSETS[0]]), payload)
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    arrivals.sort(key=lambda arrival: arrival[0])
    offsets = {0: (1 << 20) - 40, 1: 5, 2: 1 << 40}
    messages = []
    for arrival_time, payload in arrivals:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 30 + [2, 9, 3 << 20])
        messages.append(
            make_message(offsets[partition], payload, arrival_time, partition)
        )
    return [*messages, make_message(0, as_json(event()), arrivals[-1][0], partition=3)]


def _random_timestamp(rng: random.Random, base_times: list[datetime]) -> datetime:
    return rng.choice(base_times) + rng.choice(TIME_OFFSETS) + rng.choice(TIME_OFFSETS)


def _event(rng: random.Random, event_time: datetime) -> dict:
    naive_time = event_time.replace(tzinfo=None)
    aware_time = event_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
    rare_timestamps = [
        str(naive_time),
        f"{naive_time.isoformat()}Z",
        aware_time.isoformat(),
        rng.choice(EDGE_CASE_TIMESTAMPS),
    ]
    timestamp_str = rng.choice([naive_time.isoformat()] * 7 + rare_timestamps)
    event_id = rng.choice([f"e{rng.randrange(4000)}"] * 30 + ["", "E1 ", None])
    values = (
        rng.choice(choices)
        for choices in (USERS, MOVIES, TYPES, [timestamp_str], DURATIONS, RATINGS)
    )
    return event(*values, event_id=event_id)
