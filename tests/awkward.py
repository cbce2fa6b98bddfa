"""A small edge-case dataset covering every table.

All data is synthetic, including the deliberately malformed payloads and images. A third of the
events are skewed to one user, catalogs are small enough to be exhausted, timestamps fall exactly on
boundaries, and strings differ only in case, whitespace or Unicode normalization form.
"""

import datetime
import json
import random
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from needledrop import schemas
from tests.images import encode_png, random_pixels
from tests.support import NOON, make_arrow_table, make_topic_record

LARGE_INT = 5_000_000_000
LOOKALIKE_STRINGS = [
    "zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
    "zoe\N{COMBINING DIAERESIS}",
]
# These two sort differently by code point than by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\N{HEADPHONE}", "\N{FULLWIDTH TILDE}"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    *LOOKALIKE_STRINGS,
    *HIGH_CODE_POINT_CHARS,
    'a"b\\\n\t',
    "None",
    "%s",
]
USERS = EDGE_CASE_STRINGS + ["Guest", "7"] + [f"user{i}" for i in range(24)]
ACTIONS = ["play"] * 5 + ["like", "skip", "dislike"] * 3 + ["LIKE", "like ", "", None]
EVENT_PRICES = [0.99, 1.29, 0.125, 1.005, 0.985, 0.995, -0.015, 0.0, None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"no json",
    b"\xff\xfe{}",
    b'{"userId": "7", "user_id": "7"',
    b'{"userId": "7", "user_id": "7"} junk',
    b'{"userId": "7"}{"user_id": "7"}',
    b"{'userId': '7'}",
    b'[{"userId": "7", "user_id": "7"}]',
    b"null",
    b" 17 ",
    b"{}",
    b'{"USERID": "7", "USER_ID": "7", "in": {"userId": "7", "user_id": "7"}}',
    b'\n{"userId": 7, "user_id": 7, "level": true, "artist": [1], "action_type": 3}\t',
]
WRONG_TYPE_VALUES = ["12", 1.5, True, [1], {"a": 1}, 2**31, 2**63, ""]


def write_tables(output_dir: Path, empty: bool = False) -> None:
    for name, rows in tables().items():
        table = make_arrow_table([] if empty else rows, schemas.TABLES[name])
        pq.write_table(table, output_dir / f"{name}.parquet")


@cache
def tables() -> dict[str, list[dict]]:
    """Return the rows of each table, with topic and archive rows in arrival order."""
    rng = random.Random(20)
    catalog = _make_catalog(rng)
    artists = {row["artist_id"]: row for row in catalog["artists"]}
    albums = {
        row["album_id"]: artists.get(row["artist_id"], {}) | row
        for row in catalog["albums"]
    }
    tracks = [albums.get(row["album_id"], {}) | row for row in catalog["tracks"]]
    tracks += [{"track_id": None}, {"track_id": 404, "artist_name": "Unlisted"}]
    archive_prices = [*EVENT_PRICES, float("nan"), float("inf")]
    return catalog | {
        "interactions": _to_archive_rows(
            rng, _interactions(rng, tracks, archive_prices)
        ),
        "interaction_records": _to_topic_records(
            rng, _interactions(rng, tracks, EVENT_PRICES)
        ),
        "listens": _to_archive_rows(rng, _make_listens(rng, tracks)),
        "listen_records": _to_topic_records(rng, _make_listens(rng, tracks)[:-3]),
        "count_changelog": _make_changelog(rng),
        "player_actions": _make_player_actions(rng, tracks),
        "saved_recommendations": _make_saved_recommendations(rng, tracks),
        "lookup_requests": _make_lookup_requests(rng),
        "camera_frames": _make_camera_frames(),
    }


def _user(rng: random.Random) -> str | None:
    return (
        "guest"
        if rng.random() < 1 / 3
        else USERS[int(rng.triangular(0, len(USERS), 0))]
    )


def _make_catalog(rng: random.Random) -> dict[str, list[dict]]:
    names = ["Twin", "Twin", "twin", *EDGE_CASE_STRINGS[:8], "x" * 5000, "Solo", "Duo"]
    artists = [
        {"artist_id": LARGE_INT + i, "artist_name": name}
        for i, name in enumerate(names)
    ]
    artist_ids = [row["artist_id"] for row in artists] + [
        LARGE_INT,
        LARGE_INT,
        LARGE_INT + 2,
        None,
        404,
    ]
    titles = ["Live", "Live ", None]
    albums = [
        {"album_id": i - 3, "album_title": rng.choice(titles), "artist_id": artist_id}
        for i, artist_id in enumerate(artist_ids)
    ]
    album_ids = [row["album_id"] for row in albums] + [None, 404]
    tracks = [
        {
            "track_id": (i - 5) * LARGE_INT,
            "track_name": rng.choice(EDGE_CASE_STRINGS),
            "album_id": album_id,
            "track_length_ms": rng.choice([None, 0, 2**31 - 1]),
            "unit_price": rng.choice(
                [None, *map(Decimal, ["0", "0.99", "0.99", "1.29", "9.99"])]
            ),
            "genre": rng.choice(["dub", "Dub", "folk", None]),
        }
        for i, album_id in enumerate(album_ids + rng.choices(album_ids, k=25))
    ]
    return {"artists": artists, "albums": albums, "tracks": tracks}


def _interactions(rng: random.Random, tracks: list[dict], prices: list) -> list[dict]:
    events = []
    for _ in range(700):
        user, track = _user(rng), rng.choice(tracks)
        event = {
            name: track.get(name) for name in schemas.TABLES["interactions"].names[1:]
        }
        event |= {"user_id": user, "action_type": rng.choice(ACTIONS)}
        event["unit_price"] = rng.choice(prices)
        if rng.random() < 0.1:
            event["artist_name"] = rng.choice(tracks).get("artist_name")
        if user in ("", "7", "user1") and len(events) > 400:
            event["action_type"] = "dislike"
        events += [event] * rng.choice([1] * 9 + [2])
    return events


def _make_listens(rng: random.Random, tracks: list[dict]) -> list[dict]:
    events, now = [], int(NOON.timestamp())
    for _ in range(700):
        now += rng.choice([0, 0, 1, 29, 30, 60] * 6 + [1799, 1800, 1801, 20_000])
        track = rng.choice(tracks)
        events.append(
            dict.fromkeys(schemas.TABLES["listens"].names[1:])
            | {
                "ts": rng.choice(
                    [now] * 30 + [now - 150, now - 2000, now * 1000, 0, -1, None]
                ),
                "user_id": _user(rng),
                "level": rng.choice(["free", "paid", "paid", "Paid", None]),
                "location": rng.choice(EDGE_CASE_STRINGS[:5]),
                "artist": track.get("artist_name"),
                "track_id": track["track_id"],
                "session_id": rng.choice([1, 1, 1, LARGE_INT, None]),
                "item_in_session": rng.choice([None, *range(20)]),
                "status": 200,
            }
        )
    return events + [
        events[0] | {"ts": ts} for ts in (4_102_444_800, 4_102_444_799, -(2**63))
    ]


def _to_archive_rows(rng: random.Random, events: list[dict]) -> list[dict]:
    sequence_numbers = sorted(rng.sample(range(-(2**61), 2**62), len(events)))
    return [event | {"seq": seq} for seq, event in zip(sequence_numbers, events)]


def _to_topic_records(rng: random.Random, events: list[dict]) -> list[dict]:
    field_names = {column: field for field, column in schemas.COLUMN_NAMES.items()}
    if "action_type" in events[0]:
        del field_names["user_id"]
    rows, elapsed = [], 0.0
    for event in events:
        payload = {field_names.get(name, name): value for name, value in event.items()}
        if rng.random() < 0.1:
            field = rng.choice(
                ["ts", "status", "track_id", "track_length_ms", "unit_price"]
            )
            payload[field] = rng.choice(
                WRONG_TYPE_VALUES[:-2] if field == "unit_price" else WRONG_TYPE_VALUES
            )
        value = json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()
        key = None if event["user_id"] is None else event["user_id"].encode()
        if rng.random() < 0.15:
            key, value = rng.choice([None, b""]), rng.choice(MALFORMED_PAYLOADS)
        for delay in rng.choice([[0]] * 12 + [[1], [60], [400], [0, 600, 600.000001]]):
            elapsed += delay
            rows.append(
                make_topic_record(
                    value, 3 * len(rows), rng.choice([0, 1, 5]), key, elapsed
                )
            )
    return sorted(rows, key=lambda row: (row["broker_time"], row["partition_id"]))


def _make_changelog(rng: random.Random) -> list[dict]:
    keys = [name.encode() for name in USERS[1:] + ["Twin"]] + [b"\xff"]
    values = [
        None,
        b"",
        b"12\n",
        b"-1",
        b"1.5",
        b"\xff",
        b"9" * 19,
        b"9" * 18,
        b"007",
        b"5",
        b"0",
    ]
    topics = ["user-counts", "artist-counts", "other"]
    return [
        make_topic_record(
            rng.choice(values),
            offset,
            rng.randrange(3),
            rng.choice(keys),
            offset // 100,
        )
        | {"topic": rng.choice(topics)}
        for offset in range(300)
    ]


def _make_player_actions(rng: random.Random, tracks: list[dict]) -> list[dict]:
    actions = [
        {
            "action_id": LARGE_INT + i,
            "user_id": _user(rng),
            "track_id": rng.choice(tracks[:2] * 40 + tracks)["track_id"],
            "action_type": rng.choice(ACTIONS),
            "acted_at": NOON
            + datetime.timedelta(0, 200 * rng.randrange(40), rng.randrange(2)),
        }
        for i in range(500)
    ]
    return actions + rng.sample(actions, 40)


def _make_saved_recommendations(rng: random.Random, tracks: list[dict]) -> list[dict]:
    tracks_with_artist = [
        track for track in tracks if track.get("artist_name") is not None
    ]
    return [
        rng.choice(tracks_with_artist)
        | {"user_id": user, "unit_price": rng.choice(EVENT_PRICES[:-1] + [1234567.125])}
        | {"score": 4.0, "generated_at": "2025-02-01T00:00:00+00:00"}
        for user in [*USERS[1:], "guest", "gone"]
    ]


def _make_lookup_requests(rng: random.Random) -> list[dict]:
    endpoints = ["count", "recommendation", "Count"]
    return [
        {
            "request_id": request_id,
            "endpoint": rng.choice(endpoints),
            "user_id": rng.choice([_user(rng), "stranger", None]),
            "requested_at": NOON,
        }
        for request_id in range(400)
    ]


def _make_camera_frames() -> list[dict]:
    valid_images = [
        encode_png(random_pixels(*shape))
        for shape in [(1, 1, 3), (9, 7, 1), (500, 3, 4)]
    ]
    images = [
        *valid_images,
        valid_images[0],
        None,
        b"",
        b"no image",
        valid_images[1][:-1],
    ]
    return [
        {"frame_id": LARGE_INT + i, "captured_at": NOON, "image_bytes": image}
        for i, image in enumerate(images)
    ]
