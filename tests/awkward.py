"""Generate small random tables full of edge cases: ties, window boundaries, nulls, duplicates and a skewed visitor key.

All data is synthetic, including the deliberately malformed messages and SQL texts.
"""

import json
import random
from datetime import timedelta

from tests.building import (
    ONE_MICROSECOND,
    append_parquet_file,
    ago,
    at,
    make_event,
    identities,
)

TEXTS = [None, "", "a", "A", "b ", "é", "e\u0301", "～", "\U0001f600"]
VISITORS = ["", "é", "\U0001f600", "～", *(f"v{index}" for index in range(150))]
CUSTOMERS = ["", "\U0001f600", "～", *(f"c{index}" for index in range(40))]
MALFORMED_IDENTITY_MAPS = [
    None,
    {},
    {"ECID": None},
    {"ECID": []},
    {"ECID": [None, {"id": "v1", "primary": True}]},
    {"ECID": [{"id": None, "primary": True}, {"id": "v2", "primary": None}]},
    identities(ecid="v3", CRMID="c1"),
]
REFERRERS = [
    None,
    "",
    "not a url",
    "https://www.google.example/search",
    "HTTPS://WWW.GOOGLE.EXAMPLE:443",
    "http://a@b@Shop.example:/x@y",
    "app://É.example?google#x",
    "https://:80/",
    "https://host.example:80\n",
    "x-app://host.example",
]
BOUNDARY_TIMESTAMPS = [
    *(
        ago(days=days)
        for days in (-40, 0, 1, 7, 30, 37, 60, 90, 91, 120, 180, 181, 240, 365)
    ),
    *map(
        at,
        (
            "1970-01-01",
            "2022-12-03",
            "2023-01-01",
            "2023-06-03",
            "2023-09-01",
            "2023-10-31",
            "2024-01-01",
        ),
    ),
]
TIMESTAMP_OFFSETS = [
    timedelta(),
    timedelta(),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    *(timedelta(minutes=m) for m in (-30, -10, 15, 30, 45, 60, 90)),
]
INGESTION_DELAYS = [
    timedelta(),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    *(
        timedelta(hours=h) + offset
        for h in (2, 24, 900)
        for offset in (timedelta(), ONE_MICROSECOND)
    ),
]
SQL_FRAGMENTS = [
    *(
        "-- name: n",
        "--name:m \t",
        " \t-- owner: Ann ",
        "-- Owner: x",
        "-- owner:",
        "-- old_owner: x",
    ),
    *(
        "-- category: c",
        "-- description: >",
        "-- description: d",
        "--   folded ",
        "--    more",
        "--   ",
        "--  two",
    ),
    *(
        "-- tags: b, a,,b ,é",
        "-- tags: ,",
        "-- last_updated: 1:2",
        "SELECT 1 -- owner: y",
    ),
    *(
        "from",
        "FROM experience_events",
        "experience_events",
        "join\tEXPERIENCE_EVENTS_2",
        "_Acp_Year",
    ),
    *("drop-off", "drop_rate", "éDELETE", "\U0001d49cALTER", "\U0001f600CREATE"),
    *(
        "insert²",
        "ınsert",
        "inſert",
        "truncate,insert",
        "'",
        '"',
        "`",
        "/*",
        "*/",
        "/*/",
        "DROP/**/VIEW",
    ),
]


def write_edge_case_tables(data_dir, seed, files=1):
    """Write all five input tables, each split into ``files`` Parquet files in ingestion order."""
    rng = random.Random(seed)
    events = generate_edge_case_events(rng)
    tables = {
        "experience_events": sorted(events, key=lambda row: row["ingested_at"]),
        "event_feed": generate_edge_case_feed(rng, events),
        "profile_snapshot_export": generate_edge_case_profiles(rng, range(110)),
        "profile_incoming": generate_edge_case_profiles(rng, range(60, 140)),
        "query_log": generate_edge_case_queries(rng),
    }
    for table_name, rows in tables.items():
        for part in range(files):
            append_parquet_file(
                data_dir,
                table_name,
                rows[part * len(rows) // files : (part + 1) * len(rows) // files],
            )
    return tables


def generate_edge_case_events(rng):
    rows = [_generate_event(rng, "v0", BOUNDARY_TIMESTAMPS) for _ in range(700)]
    for visitor_id in VISITORS:
        boundaries = rng.sample(BOUNDARY_TIMESTAMPS, rng.randint(1, 3))
        rows += [
            _generate_event(rng, visitor_id, boundaries)
            for _ in range(rng.randint(1, 16))
        ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def generate_edge_case_profiles(rng, profile_ids):
    rows = [
        {
            "profile_id": profile_id,
            "updated_at": ago(minutes=25 * age),
            "identityMap": _generate_identity_map(rng, profile_id),
        }
        for profile_id in profile_ids
        for age in rng.sample(range(8), rng.randint(1, 4))
    ]
    rows += rng.choices(rows, k=20)
    rng.shuffle(rows)
    return rows


def generate_edge_case_feed(rng, events):
    timestamps = [
        "2024-01-01T00:30:00+01:00",
        "2023-12-31T23:30:00Z",
        "2024-01-04T10:00:00.123456-08:00",
    ] * 6
    timestamps += [
        None,
        5,
        "2023-02-29T00:00:00Z",
        "2024-01-04T24:00:00Z",
        "2024-01-04T10:00:00",
        "2024-01-04T10:00:00Z\n",
    ]
    payloads = [None, "", "null", "[]", '"text"', "{}", "{} {}"]
    for row in rng.sample(events, 200):
        message = {
            name: value
            for name, value in row.items()
            if name not in ("_acp_year", "ingested_at")
        }
        message |= {
            "_id": rng.choice([row["_id"], f"new{rng.randrange(30)}"]),
            "timestamp": rng.choice(timestamps),
        }
        message |= rng.choice(
            [
                {},
                {},
                {"device": "tv"},
                {"web": [1]},
                {"identityMap": {"ECID": "v1"}},
                {"x": {"_id": "y"}},
            ]
        )
        text = json.dumps(message, ensure_ascii=rng.random() < 0.5)
        payloads.append(
            rng.choice(
                [text] * 9 + [f" {text}\n", text[:-1], text + text[:9], f"[{text}]"]
            )
        )
    line_ids = rng.sample(range(1_000), len(payloads))
    return [
        {
            "line_id": line_id,
            "received_at": ago(days=-rng.randint(1, 3)),
            "payload": payload,
        }
        for line_id, payload in zip(line_ids, payloads)
    ]


def generate_edge_case_queries(rng):
    def generate_sql():
        return "".join(
            fragment + rng.choice(["\n", "\r\n", "\n", "\r", " ", ""])
            for fragment in rng.choices(SQL_FRAGMENTS, k=14)
        )

    complete_header = "-- name: n\n-- description: >\r\n--   one\r\n--   two\n-- category: c\n-- owner: o\n"
    sql_texts = [
        None,
        "",
        *(generate_sql() for _ in range(400)),
        *(complete_header + fragment for fragment in SQL_FRAGMENTS),
    ]
    return [
        {
            "query_id": query_id,
            "sql": sql,
            "submitted_at": rng.choice([None, *BOUNDARY_TIMESTAMPS]),
        }
        for query_id, sql in enumerate(sql_texts)
    ]


def _generate_event(rng, visitor_id, boundaries):
    event_time = rng.choice(boundaries) + rng.choice(TIMESTAMP_OFFSETS)
    row = make_event(
        visitor_id,
        event_time,
        _id=rng.choice([None, "", *[f"e{rng.randrange(900)}"] * 8]),
        eventType=rng.choice(
            [
                None,
                "web.pageView",
                "web.pageView",
                "web.pageView",
                "web.formStarted",
                "web.formFilledOut",
            ]
        ),
        name=rng.choice(
            [None, "user_registration ", "user_registration", "user_registration"]
        ),
        crmid=rng.choice(CUSTOMERS) if rng.random() < 0.15 else None,
        device_type=rng.choice(TEXTS[:5]),
        via=rng.choice([None, None, "unknown", *TEXTS[-3:], ""]),
        page=rng.choice(["signup", "signup", None, *TEXTS, "x", "y", "z"]),
        referrer=rng.choice(REFERRERS),
        country=rng.choice(TEXTS[:3]),
        source=rng.choice(TEXTS[:4]),
        medium=rng.choice([None, "", "cpc", "CPC", "email", "social"]),
        campaign=rng.choice([None, *TEXTS]),
        ingested_at=event_time + rng.choice(INGESTION_DELAYS),
    )
    corrupt_values = {
        "timestamp": None,
        "identityMap": rng.choice(MALFORMED_IDENTITY_MAPS),
        "_acp_year": rng.choice([None, 2022, 2023, 2024]),
    }
    corrupt_values |= dict.fromkeys(
        ["device", "channel", "web", "placeContext", "_myorg"]
    )
    return row | {
        column: value for column, value in corrupt_values.items() if rng.random() < 0.05
    }


def _generate_identity_map(rng, profile_id):
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_IDENTITY_MAPS)
    ecids = [
        VISITORS[profile_id],
        *([VISITORS[profile_id + 1]] if rng.random() < 0.3 else []),
    ]
    crmid = rng.choice(
        [
            None,
            CUSTOMERS[profile_id % 43],
            CUSTOMERS[profile_id % 43],
            rng.choice(CUSTOMERS[:4]),
        ]
    )
    identity_map = identities(
        ECID=ecids,
        CRMID=crmid if profile_id % 20 < 12 else None,
        Email=rng.choice(
            [None] * 8 + ["", "dummy", f"m{profile_id // 2}", f"m{profile_id // 2}"]
        ),
    )
    identity_map["ECID"][0]["primary"] = rng.choice([True, False, None])
    return identity_map
