"""Small review datasets for tests. All IDs, names and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_LINES_SCHEMA = pa.schema({"line_id": pa.int64(), "line": _TEXT})
SCHEMAS = {
    "reviews": pa.schema(
        {
            "review_id": _TEXT,
            "user_id": _TEXT,
            "business_id": _TEXT,
            "stars": pa.float64(),
            "useful": pa.int32(),
            "text": _TEXT,
            "reviewed_at": _TIME,
            "delivered_on": pa.date32(),
        }
    ),
    "reviewers": pa.schema(
        {"user_id": _TEXT, "name": _TEXT, "friends": pa.list_(_TEXT)}
    ),
    "businesses": pa.schema(
        {
            "business_id": _TEXT,
            "name": _TEXT,
            "city": _TEXT,
            "is_open": pa.int32(),
            "categories": _TEXT,
        }
    ),
    "review_lines": _LINES_SCHEMA,
    "reviewer_lines": _LINES_SCHEMA,
    "business_lines": _LINES_SCHEMA,
    "rec_requests": pa.schema(
        {"request_id": pa.int64(), "user_id": _TEXT, "requested_at": _TIME}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# IDs that differ only in case, whitespace or Unicode normalization form, plus two that sort
# differently in UTF-8 and UTF-16. Used for both users and businesses.
EDGE_CASE_IDS = ["", " ", "same", "Same", "same ", "é", "é", "～", "\U0001f600"]
_CATEGORIES = [
    None,
    "",
    " ,",
    "Bar",
    "bar, Inn ,BAR",
    "inn,a,b",
    "Spa",
    ",".join("abcdefghij"),
]
_MALFORMED_LINES = [
    None,
    "",
    " \t",
    "null",
    "[]",
    "17",
    "export resumed",
    '{"user_id":"cut of',
]


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_dataset(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each table as three Parquet files, or as one empty file if it is omitted or empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        for part in range(3 if rows else 1):
            write_rows(
                folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows[part::3]
            )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_reviews(ratings: Iterable[tuple], seed: int = 0) -> list[dict]:
    """Build reviews from ``(user_id, business_id, stars)`` tuples, randomly dated 2021 to 2024."""
    rng, reviews = random.Random(seed), []
    for i, (user_id, business_id, stars) in enumerate(ratings):
        reviewed_at = datetime(2021, 1, 1) + timedelta(hours=12 * rng.randrange(2900))
        reviews.append(
            {
                "review_id": f"r{i}",
                "user_id": user_id,
                "business_id": business_id,
                "stars": stars,
                "reviewed_at": reviewed_at if i % 23 else None,
                "delivered_on": reviewed_at.date()
                + timedelta(days=rng.choice([1, 1, 1, 90])),
            }
        )
    return reviews


def make_line_rows(lines: Iterable[str | dict | None]) -> list[dict]:
    texts = (json.dumps(line) if isinstance(line, dict) else line for line in lines)
    return [{"line_id": 3 * i - 5, "line": text} for i, text in enumerate(texts)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with user and business skew, duplicates, an isolated subgraph and dirty data."""
    rng = random.Random(1)
    user_ids = [f"u{i}" for i in range(50)] + EDGE_CASE_IDS
    business_ids = [f"b{i}" for i in range(30)] + EDGE_CASE_IDS

    def sample_stars() -> float:
        return rng.choice([1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 5.0])

    ratings = [
        (rng.choice(user_ids), rng.choice(business_ids), sample_stars())
        for _ in range(330)
    ]
    ratings += [("busy", rng.choice(business_ids), sample_stars()) for _ in range(150)]
    ratings += [(rng.choice(user_ids), "famous", sample_stars()) for _ in range(150)]
    ratings += [
        (f"twin{n}", business_id, 5.0)
        for n in range(3)
        for business_id in business_ids[n : n + 7]
    ]
    ratings += [
        (f"chain{n}", f"link{n + step}", sample_stars())
        for n in range(9)
        for step in (0, 1)
    ]
    ratings += [
        (f"once{n}", rng.choice(business_ids), sample_stars()) for n in range(15)
    ]
    ratings += [
        ("u1", "b1", invalid)
        for invalid in (None, float("nan"), 0.0, -1.0, 6.0, float("inf"))
    ]
    ratings += [(None, "b1", 4.0), ("u1", None, 4.0), (None, None, None)]
    reviews = make_reviews(ratings)
    tied_timestamps = {
        "reviewed_at": datetime(2024, 12, 30),
        "delivered_on": date(2024, 1, 1),
    }
    reviews += [
        reviews[1] | tied_timestamps | {"review_id": f"tie{n}", "stars": n}
        for n in (1, 4)
    ]
    reviews += [reviews[2]] * 200 + reviews[::40]
    rng.shuffle(reviews)

    fields = ("review_id", "user_id", "business_id", "stars")
    exportable = [
        review for review in reviews if review["stars"] in (1.0, 2.5, 4.0, 5.0)
    ]
    exported = [{name: review[name] for name in fields} for review in exportable[:300]]
    exported += [
        line | {"stars": 3, "date": "2024-02-29 23:59:59"} for line in exported[:25]
    ]
    exported += [
        x
        | {
            "review_id": f"new{n}",
            "user_id": f"newcomer{n % 6}",
            "date": "2023-02-29 10:00:00",
        }
        for n, x in enumerate(exported[:60])
    ]
    exported += [
        exported[0] | override
        for override in ({"stars": "4"}, {"stars": 9}, {"user_id": 7})
    ]

    names = [None, "", " Ana ", "Ana", 'Jo "J" \U0001f600']
    cities = [None, "", "  ", "Oak", " oak", "OAK ", "Elm", "Elm", "Ås"]
    businesses = [
        {
            "business_id": business_id,
            "name": rng.choice(names),
            "city": rng.choice(cities),
            "is_open": rng.choice([1, 1, 1, 0, None]),
            "categories": _CATEGORIES[i % len(_CATEGORIES)],
        }
        for i, business_id in enumerate([*business_ids[3:], "famous", "unrated"])
    ]
    categories = [*_CATEGORIES, "zoo", "spa,bar,inn", ",".join(["spa", *"abcdefgh"])]
    unrated = [
        {"business_id": f"new{n}", "categories": value}
        for n, value in enumerate(categories)
    ]
    reviewers = [
        {"user_id": user_id, "name": rng.choice(names)}
        for user_id in [*user_ids[3:], "busy", "silent"]
    ]
    friend_lists = [
        None,
        [],
        ["nobody", None],
        ["busy"],
        ["u4", "u4", "", "nobody"],
        user_ids,
    ]
    cold_start_users = [
        {"user_id": f"lurker{n}", "friends": friend_lists[n % 6]} for n in range(60)
    ]
    nested = {"hours": {"name": "x", "mon": {"from": 9.5}}, "is_open": 1.0, "name": 5}
    request_user_ids = [
        rng.choice([*user_ids, None, "nobody", "busy"]) for _ in range(60)
    ]
    requests = [
        {"request_id": i, "user_id": user_id}
        for i, user_id in enumerate(request_user_ids)
    ]

    vectors = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(60)] + [
        [1, 2, 0, 1]
    ] * 30
    vectors += [
        [0.0] * 4,
        [1.5],
        [-2.0],
        [1.0, 2.0],
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
    ]
    return {
        "reviews": reviews,
        "reviewers": reviewers + cold_start_users,
        "businesses": businesses + unrated,
        "review_lines": make_line_rows([*exported, *_MALFORMED_LINES, *exported[:10]]),
        "reviewer_lines": make_line_rows(
            [
                *reviewers[10:],
                *_MALFORMED_LINES,
                {"user_id": "u20"},
                {"user_id": "u21", "name": "New"},
            ]
        ),
        "business_lines": make_line_rows(
            [*businesses[5:], *_MALFORMED_LINES, businesses[6] | nested]
        ),
        "rec_requests": requests + requests[:5] * 10,
        "embeddings": [
            {"vec_id": 50 - n, "embedding": vector} for n, vector in enumerate(vectors)
        ],
    }
