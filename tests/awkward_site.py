"""Edge-case test data for a small site. All names, texts and malformed lines are synthetic."""

import calendar
import json
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEED_START = 1_451_606_400

# October is intentionally missing, and the last two names sort differently in UTF-16 and code point order.
MONTHS = (8, 9, 11, 12)
EDGE_CASE_NAMES = [
    "",
    " ",
    "[Deleted]",
    "ann",
    "Ann",
    "ann b",
    'o"quote\\',
    "zoë",
    "～wide",
    "\U0001f600smile",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    " 1449999999",
    "1449999999\n",
    "-1",
    "1449999999.0",
    "14499999990",
    "١٢٣",
    "2015-12-13",
]
BODIES = [
    None,
    "",
    "plain",
    "two\nlines\tand a tab",
    'a "quote" and a \\',
    "größer 世界 \U0001f600",
    "x" * 9000,
]
TITLES = [
    None,
    "",
    " ",
    "Kiln glaze notes",
    "Kiln repair",
    "Chess openings",
    'Chess "traps"\n',
    "Café crème",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    '"text"',
    "{",
    '{"id": "cut',
    '{"id": "a"} trailing',
    "{}{}",
    "{'id': 1}",
]

_TEXT = pa.string()
_INTEGER = pa.int64()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")
_RAW_LINE_FIELDS = {"line_id": _INTEGER, "source_file": _TEXT, "raw_line": _TEXT}
_COMMENT_STRING_FIELDS = dict.fromkeys(
    ["id", "name", "author", "created_utc", "subreddit", "subreddit_id", "body"], _TEXT
)
SCHEMAS = {
    "archive_comments": _COMMENT_STRING_FIELDS
    | dict.fromkeys(["link_id", "parent_id", "source_file"], _TEXT)
    | dict.fromkeys(["score", "ups", "controversiality", "retrieved_on"], _INTEGER)
    | {"edited": _FLAG},
    "submissions": {"name": _TEXT, "pool_no": _INTEGER, "title": _TEXT, "url": _TEXT},
    "archive_lines": _RAW_LINE_FIELDS,
    "replay_lines": _RAW_LINE_FIELDS,
    "live_comments": _COMMENT_STRING_FIELDS
    | {
        "arrival_no": _INTEGER,
        "arrived_at": _TIME,
        "ups": _INTEGER,
        "url": _TEXT,
        "title": _TEXT,
    },
    "topic_messages": dict.fromkeys(["topic_offset", "topic_partition"], _INTEGER)
    | {"arrived_at": _TIME, "message_key": _TEXT, "payload": _TEXT},
    "page_requests": {
        "request_id": _INTEGER,
        "requested_at": _TIME,
        "user_name": _TEXT,
    },
    "focus_users": {"user_name": _TEXT},
}


def write_site(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all site tables to Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables covering all known data quality issues in the feeds.

    Includes hot posts, a bot, a long chain of users, a disconnected clique and an isolated user.
    """
    rng = random.Random(seed)
    users = [*EDGE_CASE_NAMES, *(f"user{i}" for i in range(30))]
    authors = [*users, *["bot"] * 8, "[deleted]", "[deleted]", None]
    comments = _make_archive_comments(rng, authors)
    feed = _make_feed_comments(rng, [*authors, "newcomer", "chain3"])
    requested_users = [
        *users,
        "bot",
        "bot",
        "loner",
        "newcomer",
        "chain0",
        "club1",
        "nobody",
        "[deleted]",
        None,
    ]
    return {
        "submissions": _make_submissions(rng),
        "archive_comments": comments,
        "archive_lines": _make_archive_lines(rng, comments),
        "live_comments": feed,
        "topic_messages": _make_topic_messages(rng, feed),
        "replay_lines": _make_replay_lines(rng, feed),
        "page_requests": [
            {
                "request_id": 3 * i,
                "requested_at": _make_timestamp(rng.uniform(-30, 800)),
                "user_name": name,
            }
            for i, name in enumerate(requested_users * 2)
        ],
        "focus_users": [
            {"user_name": name}
            for name in [*requested_users[:20], *requested_users[-7:], "ann"]
        ],
    }


def _make_timestamp(offset: float) -> datetime:
    return datetime.fromtimestamp(FEED_START + offset, timezone.utc)


def _make_url(post_id: int) -> str:
    return f"https://forum.example/{'P' if post_id % 7 == 0 else 'p'}/{post_id}"


def _make_submissions(rng: random.Random) -> list[dict]:
    urls = {post_id: _make_url(post_id) for post_id in range(80)} | {
        5: _make_url(4),
        6: _make_url(0),
        7: None,
        8: "",
    }
    return [
        {"name": f"t3_{n}", "pool_no": 2 * n, "title": rng.choice(TITLES), "url": url}
        for n, url in urls.items()
    ]


def _make_archive_comments(rng: random.Random, authors: list) -> list[dict]:
    interactions = [
        (rng.choice(authors), rng.choice([0, 0, 1, 2, *[rng.randrange(55)] * 5, 999]))
        for _ in range(420)
    ]
    interactions += [
        (f"chain{edge + endpoint}", 60 + edge)
        for edge in range(9)
        for endpoint in (0, 1)
    ]
    interactions += [
        (f"club{member}", post_id) for member in range(4) for post_id in (70, 71, 72)
    ] + [("loner", 73)]

    rows = []
    for i, (author, post_id) in enumerate(interactions):
        month = rng.choice(MONTHS)
        created_utc = (
            calendar.timegm(
                (2015, month, rng.choice([1, 16, 28]), 0, 0, rng.randrange(3))
            )
            - 1
        )
        parent_ids = [
            f"t3_{post_id}",
            None,
            "",
            "t1_gone",
            f"c{i - 1}",
            f"t1_c{i}",
            f"t1_c{i + 1}",
        ]
        subreddit_id = rng.choice([None, *[f"t5_zz000{post_id % 4}"] * 9])
        rows.append(
            {
                "id": f"c{i}",
                "name": f"t1_c{i}",
                "author": author,
                "created_utc": (
                    rng.choice([*INVALID_TIMESTAMPS, "0000000007"])
                    if rng.random() < 0.08
                    else str(created_utc)
                ),
                "link_id": None if i % 97 == 13 else f"t3_{post_id}",
                "parent_id": (
                    f"t1_c{i - 1}" if rng.random() < 0.8 else rng.choice(parent_ids)
                ),
                "subreddit": subreddit_id and subreddit_id.upper(),
                "subreddit_id": subreddit_id,
                "body": rng.choice(BODIES),
                "score": rng.choice([None, -3, 0, 12]),
                "ups": i,
                "controversiality": i % 2,
                "edited": rng.choice([None, True, False]),
                "retrieved_on": created_utc
                + rng.choice([5, 60, 40 * 86_400 if month < 12 else 5]),
                "source_file": f"2015/RC_2015-{month:02d}",
            }
        )
    changes = [
        {"author": "[deleted]"},
        {"author": None},
        {"score": 99},
        {"body": None},
        {"author": "user1"},
    ]
    recrawled = [
        row | {"retrieved_on": row["retrieved_on"] + 777} | rng.choice(changes)
        for row in rng.sample(rows[:420], 50)
    ]
    restored = [
        row | {"retrieved_on": row["retrieved_on"] + 1, "author": "ann"}
        for row in recrawled[:8]
    ]
    rows += recrawled + restored + rng.sample(rows, 15) + [rows[3]] * 12
    rng.shuffle(rows)
    return rows


def _make_feed_comments(rng: random.Random, authors: list) -> list[dict]:
    """Generate bursts of comments. ``arrived_at`` may be out of order relative to ``arrival_no``."""
    rows = []
    for i, burst_start in enumerate(
        sorted(rng.choices([0, 10, 20, 95, 160, 350, 360, 370, 500, 700], k=220))
    ):
        offset = burst_start + rng.choice([0, rng.uniform(0, 25)])
        delay = rng.choice([0, 0, 0, 1, 59, 60, 61, 120, 121, 86_400, -400])
        rows.append(
            {
                "arrival_no": 10 * i,
                "arrived_at": _make_timestamp(offset),
                "id": f"m{rng.randrange(i + 1) if rng.random() < 0.15 else i}",
                "author": rng.choice(authors),
                "created_utc": (
                    rng.choice(INVALID_TIMESTAMPS)
                    if rng.random() < 0.08
                    else str(FEED_START + int(offset) - delay)
                ),
                "subreddit": rng.choice([None, "Pottery"]),
                "subreddit_id": "t5_zz0001",
                "body": rng.choice(BODIES),
                "url": rng.choice(
                    [
                        None,
                        *[_make_url(0)] * 5,
                        *[_make_url(90)] * 4,
                        *[_make_url(rng.randrange(110))] * 9,
                    ]
                ),
                "title": rng.choice(TITLES),
            }
        )
    return rows


def _make_json_payload(rng: random.Random, row: dict) -> dict:
    """Build a comment payload with shuffled keys and occasional missing, extra or wrongly typed fields."""
    fields = {
        key: value
        for key, value in row.items()
        if key not in ("source_file", "arrived_at", "arrival_no")
    }
    type_mismatches = [
        {"created_utc": 1_449_000_000},
        {"score": "12"},
        {"score": 1.5},
        {"ups": True},
        {"edited": 1_449_000_001},
    ]
    fields |= rng.choice(
        [*type_mismatches, {"reports": [{"author": "nobody", "id": None}]}, *[{}] * 12]
    )
    keys = rng.sample(list(fields), len(fields) - (rng.random() < 0.2))
    return {key: fields[key] for key in keys}


def _make_json_messages(rng: random.Random, rows: list[dict]) -> list:
    return [
        *(
            json.dumps(_make_json_payload(rng, row), ensure_ascii=rng.random() < 0.5)
            for row in rows
        ),
        *MALFORMED_JSON,
        " {} ",
    ]


def _make_archive_lines(rng: random.Random, comments: list[dict]) -> list[dict]:
    files = [
        *["2014/RC_2014-11", "2014/RC_2014-12", "2015/RC_2015-01"] * 6,
        "2014/RC_2014-12.tmp",
        "2015/_SUCCESS",
    ]
    lines = [
        (rng.choice(files), text) for text in _make_json_messages(rng, comments)
    ] + [("2015/RC_2015-02", "no JSON at all")]
    return [
        {"line_id": 2 * i, "source_file": file, "raw_line": text}
        for i, (file, text) in enumerate(lines)
    ]


def _make_topic_messages(rng: random.Random, feed: list[dict]) -> list[dict]:
    return [
        {
            "topic_partition": i % 3,
            "topic_offset": i // 3,
            "arrived_at": feed[i % len(feed)]["arrived_at"],
            "message_key": rng.choice([None, None, "key"]),
            "payload": text,
        }
        for i, text in enumerate(_make_json_messages(rng, feed))
    ]


def _make_replay_lines(rng: random.Random, feed: list[dict]) -> list[dict]:
    messages = [_make_json_payload(rng, row) for row in feed]
    oversized_batch = [
        None if i % 100 == 0 else {"id": f"burst{i}"} for i in range(1005)
    ]
    batches = [
        messages[:5],
        [None, messages[5], 3, '{"id": "text"}', [messages[6]], {}, messages[5]],
        messages[7:60],
        oversized_batch,
    ]
    texts = [
        *map(json.dumps, batches),
        json.dumps(messages[0]),
        json.dumps(messages[:2])[:-1],
        "[] []",
        *MALFORMED_JSON,
    ]
    return [
        {"line_id": i, "source_file": "replay/feed", "raw_line": text}
        for i, text in enumerate(texts)
    ]
