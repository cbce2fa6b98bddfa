"""Tests for batch and streaming recommendations using synthetic interaction histories."""

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from needledrop import schemas
from needledrop.analytics import preferences
from needledrop.functions.scoring import ACTION_SCORES, with_scores
from needledrop.operators import joins
from needledrop.publishing.player import publish_actions
from needledrop.queries.recommendations import lookup_recommendations
from needledrop.recommend import picks
from needledrop.recommend.blended import blended_picks
from needledrop.recommend.fallbacks import random_picks
from needledrop.recommend.history import pick_history
from needledrop.recommend.serving import answer_recommendations
from needledrop.sources.topics import FolderTopic
from needledrop.streaming.recommender import recommendation_table, start_recommender
from tests.support import (
    NOON,
    append_parquet_file,
    to_multiset,
    frame,
    records,
    collect_shuffle_metrics,
)

ARTISTS = dict(enumerate("AAABBCCCD", 1))
PRICES = dict(enumerate([0.99, 1.99, 1.99, 0.99, 1.49, 0.99, None, 1.99, 0.99], 1))
HISTORIES = {
    "below threshold": [("play", 1)] * 9,
    "at threshold": [("play", 1)] * 10,
    "tied artists": [("play", 4)] * 5 + [("play", 1)] * 5,
    "best artist used up": [("like", 9)] * 9 + [("play", 4)],
    "unpriced track": [("play", 6)] * 10,
    "changed their mind": [("play", 1)] * 10 + [("dislike", 1)] * 4,
    "saw the pick": [("play", 4)] * 10 + [("play", 5)],
    "unknown action": [("share", 2)] * 9 + [("like", 1)],
}
CURRENT_EVENTS = [
    ("at threshold", 2, 10),
    ("tied artists", 5, 5),
    ("best artist used up", 5, 1),
    ("unpriced track", 7, 10),
    ("unknown action", 3, 3),
]
LATEST_EVENTS = CURRENT_EVENTS + [("changed their mind", 2, 1), ("saw the pick", 5, 10)]
PICK_COLUMNS = ("user_id", "track_id", "score")


def events(history_slice: slice = slice(None)) -> list[dict]:
    return [
        {"user_id": user, "action_type": action, "track_id": track}
        | {"artist_name": ARTISTS[track], "unit_price": PRICES[track]}
        for user, history in HISTORIES.items()
        for action, track in history[history_slice]
    ]


@pytest.fixture(scope="module")
def playable(spark):
    rows = [
        (
            track,
            artist,
            PRICES[track] and Decimal(str(PRICES[track])),
            "Song",
            "Album",
            1000,
        )
        for track, artist in ARTISTS.items()
    ]
    base_schema = "track_id long, artist_name string, unit_price decimal(10,2)"
    metadata_schema = "track_name string, album_title string, track_length_ms int"
    return frame(spark, rows, f"{base_schema}, {metadata_schema}")


@pytest.fixture(scope="module")
def scored(spark):
    rows = [event | {"seq": seq} for seq, event in enumerate(events())]
    return with_scores(frame(spark, rows, schemas.TABLES["interactions"]))


@pytest.fixture(scope="module")
def shelves(playable):
    return picks.rank_tracks_by_artist(playable)


def test_current_picks(scored, shelves):
    assert to_multiset(
        picks.current_picks(picks.as_activity(scored), shelves), *PICK_COLUMNS
    ) == to_multiset(CURRENT_EVENTS)


def test_latest_picks_retain_previous_pick_when_no_candidate_qualifies(scored, shelves):
    assert to_multiset(
        picks.latest_picks(picks.as_activity(scored), shelves), *PICK_COLUMNS
    ) == to_multiset(LATEST_EVENTS)


def test_history_has_one_row_per_generated_pick(scored, shelves):
    history_df = pick_history(picks.as_activity(scored), shelves)
    user_history_df = history_df.filter("user_id = 'changed their mind'")
    assert to_multiset(user_history_df, "event_number", "score") == to_multiset(
        [(10, 10), (11, 7), (12, 4), (13, 1)]
    )


def test_history_shuffles_full_event_rows_once(spark, scored, shelves):
    shuffles = collect_shuffle_metrics(
        spark, lambda: pick_history(picks.as_activity(scored), shelves)
    )
    assert (
        sum(
            "position" in columns and "artist_name" in columns
            for columns, _ in shuffles
        )
        == 1
    )


def test_history_computes_candidates_without_shuffling_user_ids(spark, scored, shelves):
    shuffles = collect_shuffle_metrics(
        spark, lambda: pick_history(picks.as_activity(scored), shelves)
    )
    candidate_shuffles = [
        columns for columns, _ in shuffles if "seen_at" in columns or "_rank" in columns
    ]
    assert candidate_shuffles and not any(
        "user_id" in columns for columns in candidate_shuffles
    )


def test_history_when_users_play_every_recommended_track(spark):
    tracks_df = spark.range(1, 71).selectExpr(
        "id AS track_id",
        "'A' AS artist_name",
        "'Song' AS track_name",
        "'Album' AS album_title",
    )
    ranked_tracks_df = picks.rank_tracks_by_artist(
        tracks_df.selectExpr("*", "1 AS unit_price")
    )
    event_counts = {None: 63, "": 64, "ann": 65, "bob": 70}
    plays = [
        (user, n) for user, count in event_counts.items() for n in range(1, count + 1)
    ]
    schema = (
        "user_id string, seq long, artist_name string, track_id long, action_score int"
    )
    scored_df = frame(spark, [(user, n, "A", n, 1) for user, n in plays], schema)
    history_df = pick_history(picks.as_activity(scored_df), ranked_tracks_df)
    expected = [(user, n, n + 1) for user, n in plays if 10 <= n < 70]
    assert to_multiset(
        history_df, "user_id", "event_number", "track_id"
    ) == to_multiset(expected)


def test_history_handles_null_keys_and_duplicate_events(spark, shelves):
    history = [(None, "B", 4, 1), (1, None, 2, 3), (2, "A", None, 1), (2, "A", None, 1)]
    history += [(3, "Unlisted", 404, 3), (4, "", 3, 0), (5, "B", 1, 0), (6, None, 5, 0)]
    rows = [(user, *event) for user in (None, "") for event in history] + [
        ("new", 7, "A", 1, 3)
    ]
    schema = (
        "user_id string, seq long, artist_name string, track_id long, action_score int"
    )
    result_df = pick_history(
        picks.as_activity(frame(spark, rows, schema)), shelves, min_events=2
    )
    expected_picks = [
        (1, 2, 5, 1),
        (2, 3, 5, 1),
        (2, 4, 3, 2),
        (3, 5, 3, 2),
        (4, 6, 1, 2),
        (5, 7, 5, 1),
    ]
    expected = [(user, *pick) for user in (None, "") for pick in expected_picks]
    assert to_multiset(
        result_df, "user_id", "position", "event_number", "track_id", "score"
    ) == to_multiset(expected)


def run_blended_picks(spark, ratings: list[tuple], tracks: list[tuple]):
    activity_df = frame(spark, ratings, "user_id string, track_id long, score long")
    track_schema = "track_id long, artist_id long, album_id long, genre string, unit_price decimal(10,2)"
    activity_df = activity_df.selectExpr("*", "1 AS events", "0 AS position")
    return blended_picks(activity_df, frame(spark, tracks, track_schema), min_events=2)


def test_blended_picks_search_only_artists_with_positive_scores(spark):
    tracks = [(track, track // 2, track // 2, "rock", 1) for track in range(60)]
    ratings = [("ann", 0, 99)] + [("ann", track, -1) for track in range(2, 60)]
    shuffles = collect_shuffle_metrics(
        spark, lambda: run_blended_picks(spark, ratings, tracks)
    )
    assert {row_count for columns, row_count in shuffles if "word" in columns} == {1}
    assert to_multiset(
        run_blended_picks(spark, ratings, tracks), "track_id", "affinity"
    ) == to_multiset([(1, 3 * 99 - 58)])


def test_blended_picks_prune_track_groups_that_cannot_outscore_an_unseen_track(spark):
    tracks = [(track, track // 2, track // 2, None, 1) for track in range(60)]
    ratings = [("ann", 1, 99)] + [("ann", track, 1) for track in range(2, 60, 2)]
    shuffles = collect_shuffle_metrics(
        spark, lambda: run_blended_picks(spark, ratings, tracks)
    )
    assert sum(row_count for columns, row_count in shuffles if "word" in columns) == 0
    assert to_multiset(
        run_blended_picks(spark, ratings, tracks), "track_id", "affinity"
    ) == to_multiset([(0, 2 * 99)])


def test_blended_picks_join_catalog_without_shuffling_string_user_ids(spark):
    tracks = [(track, 1, track // 2, "rock", 1) for track in range(4)]
    shuffles = collect_shuffle_metrics(
        spark, lambda: run_blended_picks(spark, [("ann", 0, 1)] * 2, tracks)
    )
    catalog_shuffles = [
        columns
        for columns, _ in shuffles
        if "album_id" in columns or "genre" in columns
    ]
    assert catalog_shuffles and not any(
        "user_id:string" in columns for columns in catalog_shuffles
    )


def brute_force_blended_pick(
    ratings: list[tuple], tracks: list[tuple], user: str | None
) -> list[tuple]:
    """Score every track and return the user's top recommendation, if any."""
    user_ratings = [(track, score) for rater, track, score in ratings if rater == user]
    rated_tracks = [
        (row, score)
        for track, score in user_ratings
        for row in tracks
        if row[0] == track
    ]
    candidates = []
    for row in tracks:
        affinities = [
            sum(
                score
                for rated_row, score in rated_tracks
                if row[idx] is not None and rated_row[idx] == row[idx]
            )
            for idx in (1, 2, 3)
        ]
        if (
            row[0] not in dict(user_ratings)
            and min(affinities[0], sum(affinities), row[4] or 0) > 0
        ):
            candidates.append((-sum(affinities) * row[4], row[0], sum(affinities)))
    return (
        [(user, *min(candidates)[1:])] if candidates and len(user_ratings) >= 2 else []
    )


def test_blended_picks_match_brute_force_reference(spark):
    rng = random.Random(3)
    genres = [None, "", "dub", "rock"]
    prices = [None, -1, 0, 1, 1, 1, 2, 2, 4]
    track_albums = enumerate(rng.choices(range(18), k=60))
    tracks = [
        (track, album // 3, album, rng.choice(genres), rng.choice(prices))
        for track, album in track_albums
    ]
    tracks += rng.sample(tracks, 6)
    users = [None, "", *map(str, range(400))]
    ratings = [
        (user, rng.choice([None, *range(62)]), rng.choice([-3, -1, 0, 1, 1, 3]))
        for user in users
        for _ in range(rng.choice([1, 2, 5, 20, 150]))
    ]
    expected = [
        pick
        for user in users
        for pick in brute_force_blended_pick(ratings, tracks, user)
    ]
    assert to_multiset(
        run_blended_picks(spark, ratings, tracks), "user_id", "track_id", "affinity"
    ) == to_multiset(expected)
    assert (
        run_blended_picks(spark, [], tracks).isEmpty()
        and run_blended_picks(spark, ratings, []).isEmpty()
    )


def test_blended_picks_handle_null_keys_and_duplicate_ids(spark):
    tracks = [(1, 1, 10, None, 3), (2, 1, 10, None, 2), (3, 1, 11, "dub", None)]
    tracks += [(4, 1, 11, "dub", 1)] * 2
    tracks += [(track, artist, 20, None, 1) for track in (5, 6) for artist in (2, 3)]
    ratings = [(None, 1, 1), (None, 1, 1), ("", 3, 3), ("", None, 3), ("new", 1, 3)]
    ratings += [("twice", 4, 1), ("twice", 404, 1), ("split", 5, 1), ("split", 1, -1)]
    actual = to_multiset(
        run_blended_picks(spark, ratings, tracks), "user_id", "track_id", "affinity"
    )
    assert actual == to_multiset(
        [(None, 2, 4), ("", 1, 3), ("twice", 1, 2), ("split", 6, 2)]
    )


def test_null_prices_rank_first_unless_disabled(playable):
    def get_artist_c_top_track(**options):
        top_track_df = picks.priciest_tracks(playable, **options).filter(
            "artist_name = 'C'"
        )
        return to_multiset(top_track_df, "track_id", "unit_price")

    assert get_artist_c_top_track() == to_multiset([(7, 0.0)])
    assert get_artist_c_top_track(unpriced_first=False) == to_multiset([(8, 1.99)])


def test_leaderboard_weights_popularity_by_price(scored):
    leaderboard_df = preferences.build_leaderboard(preferences.track_totals(scored))
    assert to_multiset(
        leaderboard_df, "place", "track_id", "revenue_score"
    ) == to_multiset(
        [(1, 9, 26.73), (2, 1, 24.75), (3, 4, 15.84), (4, 6, 9.9), (5, 5, 1.49)]
    )


def test_streaming_upserts_saved_picks_and_timestamps_only_new_picks(
    spark, playable, settings, tmp_path
):
    def read_timestamps() -> dict:
        stored_df = recommendation_table(spark, settings.output).read()
        return {row.user_id: row.generated_at for row in stored_df.collect()}

    def run_recommender():
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        return start_recommender(
            topic.stream(), lambda: playable, settings, saved_df
        ).wait()

    stale_pick = {"track_id": 99, "score": 7.0, "generated_at": "long ago"}
    users = ["at threshold", "below threshold"]
    saved_df = frame(
        spark,
        [stale_pick | {"user_id": user} for user in users],
        schemas.RECOMMENDATION,
    )
    start_time = datetime.datetime.now(datetime.UTC).replace(microsecond=0)
    append_parquet_file(tmp_path / "topic", records(events(slice(10))))
    run_recommender()
    initial_timestamps = read_timestamps()
    append_parquet_file(tmp_path / "topic", records(events(slice(10, None)), 1000))
    job = run_recommender()

    assert to_multiset(spark.table("recommendations"), *PICK_COLUMNS) == to_multiset(
        LATEST_EVENTS + [("below threshold", 99, 7)]
    )
    assert (
        datetime.datetime.fromisoformat(initial_timestamps["at threshold"])
        >= start_time
    )
    assert [
        user for user, ts in read_timestamps().items() if ts != initial_timestamps[user]
    ] == ["changed their mind"]
    assert set(job.outputs) >= {
        "user_interactions",
        "artist_preferences",
        "track_revenue",
    }
    assert [row.track_id for row in spark.table("track_revenue").collect()] == [
        9,
        1,
        4,
        6,
        5,
    ]


def test_catalog_reloads_after_refresh_interval(spark, playable, settings, tmp_path):
    play_event = {
        "user_id": "fan",
        "action_type": "play",
        "track_id": 1,
        "artist_name": "A",
    }
    append_parquet_file(tmp_path / "topic", records([play_event] * 10))
    append_parquet_file(tmp_path / "topic", records([play_event], 10))
    stream_df = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1).stream()
    catalogs = iter([playable, playable.filter("track_id <> 2")])
    job = start_recommender(
        stream_df, lambda: next(catalogs), settings, catalog_seconds=0.001
    )
    assert to_multiset(job.result(), *PICK_COLUMNS) == to_multiset([("fan", 3, 11)])


def test_catalog_change_updates_picks_for_users_without_new_events(
    spark, playable, settings, tmp_path
):
    def run_recommender(catalog_df, user: str, first_offset: int):
        play_event = {
            "user_id": user,
            "action_type": "play",
            "track_id": 1,
            "artist_name": "A",
        }
        append_parquet_file(
            tmp_path / "topic", records([play_event] * 10, first_offset)
        )
        stream_df = FolderTopic(spark, str(tmp_path / "topic")).stream()
        return to_multiset(
            start_recommender(stream_df, lambda: catalog_df, settings).result(),
            *PICK_COLUMNS,
        )

    assert run_recommender(playable, "early", 0) == to_multiset([("early", 2, 10)])
    updated_catalog_df = playable.filter("track_id <> 2")
    assert run_recommender(updated_catalog_df, "late", 10) == to_multiset(
        [("early", 3, 10), ("late", 3, 10)]
    )


def compute_picks_sequentially(history: list[dict]) -> list[tuple]:
    event_counts = Counter()
    artist_scores = defaultdict(Counter)
    seen_tracks = defaultdict(set)
    pick_by_user = {}
    for event in history:
        user = event["user_id"]
        event_counts[user] += 1
        artist_scores[user][event["artist_name"]] += ACTION_SCORES[event["action_type"]]
        seen_tracks[user].add(event["track_id"])
        candidates = [
            (-score, first_seen_order, -(PRICES[track] or 99), track)
            for first_seen_order, (artist, score) in enumerate(
                artist_scores[user].items()
            )
            for track in ARTISTS
            if score > 0 and ARTISTS[track] == artist and track not in seen_tracks[user]
        ]
        if candidates and event_counts[user] >= 10:
            pick_by_user[user] = (user, min(candidates)[-1], -min(candidates)[0])
    return list(pick_by_user.values())


def test_streaming_picks_match_sequential_reference(
    spark, playable, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)
    history = [
        {
            "user_id": rng.choice(
                [None, str(rng.randrange(250)), str(rng.randrange(250))]
            ),
            "action_type": rng.choice(list(ACTION_SCORES)),
            "track_id": rng.choices([track, None, 99], [20, 1, 1])[0],
            "artist_name": rng.choices([ARTISTS[track], "B", "b", None], [12, 1, 1, 1])[
                0
            ],
        }
        for track in rng.choices(list(ARTISTS), k=6000)
    ]
    for offset in range(0, len(history), 1500):
        append_parquet_file(
            tmp_path / "topic", records(history[offset : offset + 1500], offset)
        )
    stream_df = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1).stream()
    job = start_recommender(stream_df, lambda: playable, settings)
    assert to_multiset(job.result(), *PICK_COLUMNS) == to_multiset(
        compute_picks_sequentially(history)
    )


def test_player_actions_to_recommendation_lookup_end_to_end(
    spark, playable, settings, tmp_path
):
    action_rows = [
        event | {"action_id": -idx, "acted_at": NOON + datetime.timedelta(seconds=idx)}
        for idx, event in enumerate(events())
    ]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    actions_df = frame(spark, action_rows[::-1], schemas.TABLES["player_actions"])
    publish_actions(actions_df, playable, topic, ordered=True)
    start_recommender(topic.stream(), lambda: playable, settings).wait()

    requests = [
        (request_id, "recommendation", user, NOON)
        for request_id, user in enumerate(HISTORIES)
    ]
    responses_df = answer_recommendations(
        frame(spark, requests, schemas.TABLES["lookup_requests"]),
        recommendation_table(spark, settings.output).read(),
    )
    expected = [
        (user, track, f"${PRICES[track] or 0:.2f}") for user, track, _ in LATEST_EVENTS
    ]
    expected.append(("below threshold", None, None))
    assert to_multiset(
        responses_df, "user_id", "track_id", "price_text"
    ) == to_multiset(expected)


def test_lookup_returns_not_found_before_table_is_published(spark, tmp_path):
    requests = [(1, "recommendation", "guest", NOON)]
    append_parquet_file(
        tmp_path / "lookup_requests.parquet",
        requests,
        schemas.TABLES["lookup_requests"],
    )
    responses_df = lookup_recommendations(spark, str(tmp_path))
    assert to_multiset(
        responses_df, "request_id", "found", "price_text"
    ) == to_multiset([(1, False, None)])


def test_random_picks_are_uniform_and_deterministic(spark, playable):
    users_df = spark.range(18_001).selectExpr(
        "if(id = 18000, NULL, string(id % 9000)) AS user_id"
    )
    track_by_user = dict(
        random_picks(users_df, playable).select("user_id", "track_id").collect()
    )
    assert len(track_by_user) == 9000
    assert all(
        abs(list(track_by_user.values()).count(track) - 1000) < 150 for track in ARTISTS
    )
    repartitioned_picks_df = random_picks(
        users_df.repartition(3), playable.repartition(5)
    )
    assert to_multiset(repartitioned_picks_df, "user_id", "track_id") == to_multiset(
        track_by_user.items()
    )
    assert to_multiset(
        random_picks(users_df, playable, seed=1), "user_id", "track_id"
    ) != to_multiset(track_by_user.items())
    assert random_picks(users_df, playable.limit(0)).isEmpty()
