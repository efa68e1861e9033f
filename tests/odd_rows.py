"""Small edge-case datasets. All values, including the malformed lines, are synthetic."""

from __future__ import annotations

import random
from decimal import Decimal

from shoptrail.sources.csv_files import HEADER
from tests.support import event, parse_utc_datetime, record, seconds

MAX_LONG = 2**63 - 1
MIN_LONG = -(2**63)

# Twenty valid events whose expected metrics are calculated by hand in the tests.
SCENARIO_EVENTS = [
    *[event(1, 10, "buy", "2024-01-01 08:00")] * 3,
    *[event(1, 10, "pv", "2024-01-01 09:00")] * 2,
    event(1, 10, "cart", "2024-01-01 10:00"),
    *[event(1, 20, "buy", "2024-01-01 11:00")] * 2,
    event(2, 20, "pv", "2024-01-01 12:00"),
    event(2, 20, "buy", "2024-01-01 13:00"),
    event(3, 30, "fav", "2024-01-01 14:00", category=2),
    event(3, 30, "buy", "2024-01-01 15:00", category=2),
    event(4, 10, "pv", "2024-01-01 23:59:59", category=None),
    event(1, 10, "pv", "2024-01-02 00:00"),
    event(2, 20, "fav", "2024-01-04 12:00"),
    event(1, 30, "pv", "2024-01-08 12:00", category=2),
    event(3, 10, "buy", "2024-01-08 12:00"),
    event(1, 10, "pv", "2024-01-30 12:00"),
    event(1, 10, "pv", "2024-01-31 12:00"),
    event(4, 10, "pv", "2024-02-01 12:00"),
]

_NOON = seconds("2024-01-01 12:00")
INVALID_EVENTS = [
    (None, None, None, None, None),
    (None, 10, 1, "buy", _NOON),
    *((1, item_id, 1, "buy", _NOON) for item_id in (None, 0, -1, MIN_LONG)),
    *(
        (1, 10, 1, "buy", timestamp)
        for timestamp in (None, 0, -1, 253402300800, MAX_LONG, MIN_LONG)
    ),
    *(
        (1, 10, 1, behavior, _NOON)
        for behavior in (
            None,
            "",
            "PV",
            " pv",
            "buy ",
            "ｐｖ",
            'a,"b"',
            "two\nlines",
            "null",
            "\\N",
        )
    ),
]

_OUTLIER_TIMESTAMPS = (1, 86399, 86400, 2122934399, 2122934400, 253402300799)
_DAYS = (
    "2023-12-31 2024-01-01 2024-01-11 2024-01-12 2024-02-06 2024-02-07 2024-02-08 2024-02-10 "
    "2024-02-11 2024-02-13 2024-02-29 2024-03-01 2024-03-02 2024-03-04 2024-03-07 2024-03-08 "
    "2024-03-09"
).split()
# Seconds since midnight, at and around session, time slot and day boundaries.
_TIMES = (
    *(0, 1, 1799, 1800, 1801, 3600, 3601),
    *(12600, 14399, 14400, 21599, 21600, 57600, 84600, 86399),
)
_USERS = (MIN_LONG, -1, 0, MAX_LONG, *range(1, 27))
_ITEMS = (1, 2, 3, MAX_LONG, *range(4, 130))
_CATEGORIES = (None, 0, MIN_LONG, *range(1, 13))


def _random_event(rng: random.Random, days: list[str]) -> tuple:
    user_id = 7 if rng.random() < 0.33 else _USERS[int(rng.random() ** 3 * len(_USERS))]
    item_id = _ITEMS[int(rng.random() ** 5 * len(_ITEMS))]
    behavior = rng.choice(("pv", "pv", "pv", "fav", "cart", "buy"))
    timestamp = seconds(rng.choice(days)) + rng.choice(_TIMES)
    return event(user_id, item_id, behavior, timestamp, rng.choice(_CATEGORIES))


def make_edge_case_log(seed: int = 1) -> list[tuple]:
    """Build a log with a bot, ties, duplicates, outlier dates, extreme IDs and all invalid cases."""
    rng = random.Random(seed)
    rows = [_random_event(rng, _DAYS) for _ in range(1200)]
    rows += [
        event(5, 3, behavior, timestamp)
        for timestamp in _OUTLIER_TIMESTAMPS
        for behavior in ("pv", "buy")
    ]
    # More than 50 items sold on one day, with ties on both sides of rank 50.
    rows += [
        event(
            1000 + item_offset + buyer_offset,
            200 + item_offset,
            "buy",
            "2024-03-08 10:00",
        )
        for item_offset in range(70)
        for buyer_offset in range(1 + item_offset // 12)
    ]
    # Add enough low-activity user-days that the top 0.1% is not empty.
    rows += [event(5000 + n, 1, "pv", _DAYS[n % 3]) for n in range(2000)]
    rows += SCENARIO_EVENTS + INVALID_EVENTS * 2 + rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def make_edge_case_feed(seed: int = 2) -> list[tuple]:
    """Build a feed with delays around the on-time thresholds, late data and duplicate deliveries."""
    rng = random.Random(seed)
    days = ["2024-03-11", "2024-03-12", "2024-03-13", "2024-03-17", "2024-03-18"]
    delays = (0, 0.25, 5, 5, 5, 3000, 7200, 7200.75, 7201, -299.5, -300, -300.25, 90000)
    rows = [record(n, _random_event(rng, days), rng.choice(delays)) for n in range(700)]
    late_events = [
        _random_event(rng, ["2024-01-12", "2024-02-12", "2024-03-08"])
        for _ in range(15)
    ]
    outlier_events = [
        event(5, 3, "buy", timestamp) for timestamp in _OUTLIER_TIMESTAMPS
    ]
    new_buyer_events = [event(4242, 3, "buy", "2024-03-12")] * 2
    arrival_time = parse_utc_datetime("2024-03-12 23:59:59.999")
    extra_events = late_events + outlier_events + new_buyer_events + INVALID_EVENTS
    rows += [(-1 - n, arrival_time, *row) for n, row in enumerate(extra_events)]
    rng.shuffle(rows)
    return rows + rng.sample(rows, 80)


EDGE_CASE_LINES = [
    *(HEADER, HEADER + "\r", HEADER.upper(), " " + HEADER, "", "   ", " \r", "\t"),
    *(
        ",,,,",
        ",,,",
        ",,,,,",
        '"","","","",""',
        "1,2,3,pv",
        "1,2,3,pv,4,",
        "1;2;3;pv;4",
    ),
    *(
        "+1,-2,007,pv,-0",
        "1,2,3,pv,4\r",
        "1,2,3,pv,4\r\r",
        "1, 2,3,pv,4",
        "1,2,3, pv ,4",
    ),
    *(
        "1.0,2,3,pv,4",
        "1e3,2,3,pv,4",
        "\\N,2,3,pv,4",
        "-,2,3,pv,4",
        "１,2,3,pv,4",
        "#1,2,3,pv,4",
    ),
    f"{MAX_LONG},{MIN_LONG},{'0' * 30}1,pv,4",
    f"{MAX_LONG + 1},2,3,pv,4",
    f"1,2,3,pv,{MIN_LONG - 1}",
    *(
        '"1","2","3","a,b","4"',
        '1,2,3,"say ""hi""",4',
        '1,2,3,"""",4',
        '1,2,3,"a"",""b",4',
    ),
    *('1,2,3,"back\\",4', "1,2,3,点赞,4", "1,2,3,null,4", "1,2,3, ,4", '1,2,3," ",4'),
    "1,2,3," + "x" * 20_000 + ",4",
    '1,2,3,"' + 'y""' * 8_000 + '",4',
    "9" * 20_000,
]


def make_edge_case_uploads() -> list[tuple]:
    """Build upload rows with valid and malformed CSV lines and edge-case file names."""
    valid_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in SCENARIO_EVENTS
    ]
    files = {
        "plain.csv": [HEADER, *valid_lines, "5,3,1,buy,2122934400"],
        "odd lines+100%*.csv": EDGE_CASE_LINES,
        "_hidden/../名前=1~.csv": valid_lines[:3],
        "": valid_lines[:2],
        "日" * 83 + "xx.csv": valid_lines[:4],
        "marked.csv": ["\N{BYTE ORDER MARK}" + valid_lines[0]],
        "only_header.csv": [HEADER, ""],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_edge_case_turnover(seed: int = 3) -> list[tuple]:
    """Build sales with null, empty and look-alike names, refunds, and groups with all-null amounts."""
    rng = random.Random(seed)
    names = (None, "", "ALL", "north", "North", "north ", "é", "é")
    amounts = (
        None,
        Decimal("0.00"),
        Decimal("-3.10"),
        Decimal("0.01"),
        Decimal("999999999999.99"),
    )
    rows = [(*rng.choices(names, k=4), rng.choice(amounts)) for _ in range(300)]
    return [*rows, *rows[:20], ("unpaid", None, None, None, None)]
