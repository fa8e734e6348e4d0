"""Small test datasets. All IDs, lines and events are synthetic, including the malformed records."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
TIME = pa.timestamp("us", "UTC")
PLAYS = pa.schema(
    {"user_id": TEXT, "track_id": TEXT, "play_count": WHOLE, "row_no": WHOLE}
)
FACTORS = pa.schema({"id": WHOLE, "features": pa.list_(pa.float32())})
ENTRIES = pa.list_(pa.struct({"track_id": TEXT, "rating": pa.float32()}))
EVENTS = pa.schema(
    {
        "event_id": WHOLE,
        "user_id": TEXT,
        "track_id": TEXT,
        "played_at": TIME,
        "received_at": TIME,
    }
)
SCHEMAS = {
    "plays_train": PLAYS,
    "plays_validation": PLAYS,
    "plays_test": PLAYS,
    "genre_lines": pa.schema({"line_no": WHOLE, "raw_line": TEXT}),
    "user_factors": FACTORS,
    "track_factors": FACTORS,
    "user_codes": pa.schema({"id": WHOLE, "user_id": TEXT}),
    "track_codes": pa.schema({"id": WHOLE, "track_id": TEXT}),
    "submitted_lists": pa.schema(
        {"user_id": TEXT, "recommender": TEXT, "recommendations": ENTRIES}
    ),
    "play_log": EVENTS,
}

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " x", "x ", "X", "x", "é", "e\u0301", "\uff5e", "\U0001f3b5"]
FIRST_DAY = datetime(2024, 3, 4, tzinfo=UTC)


def write_rows(path, rows, schema):
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(data_dir, tables):
    """Write every table in the standard layout. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables():
    rng = random.Random(7)
    users = EDGE_CASE_IDS + [f"u{i}" for i in range(30)]
    tracks = EDGE_CASE_IDS + [f"t{i}" for i in range(1200)]
    popular_tracks = tracks[:60]
    cold_start_users = ["s1", "s2", "s3"]
    cold_start_tracks = ["n1", "n2"]

    train_rows = _make_plays(rng, users, popular_tracks, 500)
    train_rows += [("everything", track, 1, 0) for track in tracks]
    train_rows += [
        ("nearly", track, rng.choice([0, 1]), 0) for track in rng.sample(tracks, 650)
    ]
    users += ["everything", "nearly"]
    heavy_user_rows = [
        (user, track, 1, 0) for user in users[-2:] for track in rng.sample(tracks, 40)
    ]
    user_factors, user_codes = _vectors(rng, users[2:] + ["s1", "idle"])
    track_factors, track_codes = _vectors(rng, tracks[3:700] + ["n1"])
    return {
        "plays_train": train_rows
        + [("trackless", None, 3, 1), (None, "userless", 9000, 2)],
        "plays_validation": _make_plays(
            rng, users[:20] + cold_start_users, popular_tracks + cold_start_tracks, 90
        )
        + heavy_user_rows,
        "plays_test": _make_plays(
            rng,
            users[5:] + cold_start_users + ["trackless"],
            popular_tracks + cold_start_tracks,
            200,
        )
        + heavy_user_rows,
        "genre_lines": _make_genre_lines(
            rng, tracks[:400] + ["userless", "never played"]
        ),
        "user_factors": user_factors,
        "user_codes": user_codes,
        "track_factors": track_factors,
        "track_codes": track_codes,
        "submitted_lists": _make_submitted_lists(
            rng, users + cold_start_users, popular_tracks
        )
        + [("nobody", "idle", [])],
        "play_log": make_events(
            rng, users + cold_start_users, popular_tracks + cold_start_tracks, 600
        ),
    }


def _make_plays(rng, users, tracks, n):
    play_counts = [None, -2, 0, 1, 1, 1, 2, 3, 900]
    rows = [
        (
            rng.choice([*users, None]),
            rng.choice([*tracks, None]),
            rng.choice(play_counts),
            row_no,
        )
        for row_no in range(n)
    ]
    return rows + rng.sample(rows, n // 10)


def _vectors(rng, raw_ids):
    model_ids = [2**33 + 1, *rng.sample(range(3 * len(raw_ids)), len(raw_ids) + 1)]
    vectors = [[rng.gauss(0, 0.3) for _ in range(100)] for _ in model_ids]
    base = vectors[0]
    edge_cases = [
        base,
        base,
        base,
        [2 * value for value in base],
        [0.0] * 100,
        [-0.0] * 100,
        [],
        base[:99],
    ]
    edge_cases += [[*base[:99], invalid] for invalid in (math.nan, math.inf, None)] + [
        [math.nan] * 100
    ]
    for index, vector in zip(rng.sample(range(1, 40), len(edge_cases)), edge_cases):
        vectors[index] = vector
    factors = list(zip(model_ids, vectors))
    del factors[len(raw_ids) - 1]
    return factors, list(zip(model_ids, raw_ids))


def _make_genre_lines(rng, tracks):
    genres = ["Rock", "rock", "Rock ", "Pop", "霧歌", '"Jazz']
    lines = [f"{rng.choice(tracks)}\t{rng.choice(genres)}" for _ in range(450)]
    lines += [
        "# note",
        "#t1\tPop",
        "",
        " \t ",
        "t1",
        "t2\t",
        "\tPop",
        "t3 Pop",
        "t4\t\tPop",
        "t5\tPop\tRock",
    ]
    lines += ["\ufefft6\tPop", " #t7\tPop", *lines[:9]]
    rng.shuffle(lines)
    return [(3 * index, line) for index, line in enumerate(lines)]


def _make_submitted_lists(rng, users, tracks):
    def make_entry():
        rating = rng.choice([None, math.nan, 0.0, -0.0, 0.5, 0.5, rng.random()])
        return rng.choices(
            [{"track_id": rng.choice([*tracks, None]), "rating": rating}, None], [15, 1]
        )[0]

    def make_recommendations():
        return rng.choices(
            [[make_entry() for _ in range(rng.choice([0, 3, 30, 30, 130]))], None],
            [9, 1],
        )[0]

    return [
        (user, recommender, make_recommendations())
        for recommender in ("one", "two", "Two")
        for user in rng.sample(users, 30)
    ]


def make_events(rng, users, tracks, n):
    """Generate play events with duplicates, nulls, clock skew and delays around the 48-hour lateness limit."""
    max_delay = timedelta(hours=48)
    delays = [timedelta(minutes=5)] * 6 + [
        max_delay,
        max_delay + timedelta(microseconds=1),
        -max_delay,
        None,
    ]
    rows = []
    for event_id in range(n):
        received_at = FIRST_DAY + timedelta(hours=rng.randrange(14 * 24))
        delay = rng.choice(delays)
        played_at = None if delay is None else received_at - delay
        rows.append(
            (
                event_id,
                rng.choice([*users, None]),
                rng.choice([*tracks, None]),
                played_at,
                received_at,
            )
        )
    rows += rng.choices(rows, k=n // 5)
    rng.shuffle(rows)
    return rows
