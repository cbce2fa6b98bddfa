"""Tests for the ML models, evaluated on held-out events."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, expr, lit

from needledrop.learning import factors as factor_limits
from needledrop.learning.action_model import ActionModel, build_labeled_examples
from needledrop.learning.embeddings import train_session_embeddings
from needledrop.learning.factors import factorize
from needledrop.learning.segments import segment_users
from needledrop.learning.track_model import TrackModel
from needledrop.queries import models
from needledrop.recommend.evaluation import split_by_arrival
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.tables import read_table
from tests.support import get_data_dir, frame, read_table_rows

LABELS = {"play": 1, "like": 1, "skip": 0, "dislike": 0}


def split_train_test(data_dir: str) -> tuple[list[dict], list[dict]]:
    rows = sorted(read_table_rows(data_dir, "interactions"), key=lambda row: row["seq"])
    train_size = sum(
        5 * row["seq"] <= rows[0]["seq"] + 4 * rows[-1]["seq"] for row in rows
    )
    return rows[:train_size], rows[train_size:]


def examples_in(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["action_type"] in LABELS]


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank() @ labels
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def validate_and_get_recommendations(
    spark, data_dir: str, output_dir: str
) -> tuple[dict, dict]:
    """Validate recommendations and return each active user's recommended and candidate tracks."""
    catalog = {row.track_id for row in playable_tracks(spark, data_dir).collect()}
    history = defaultdict(list)
    for row in split_train_test(data_dir)[0]:
        if row["user_id"]:
            history[row["user_id"]].append(row["track_id"])
    known_tracks = catalog & set().union(*history.values())
    candidates = {
        user: known_tracks - set(tracks)
        for user, tracks in history.items()
        if len(tracks) >= 10
    }

    recommendations = {user: [] for user in candidates}
    for row in sorted(
        models.learned_track_recommendations(spark, data_dir, output_dir).collect()
    ):
        recommendations[row.user_id].append(row)
    for user, rows in recommendations.items():
        expected_count = min(10, len(candidates[user]))
        assert [row.place for row in rows] == list(range(1, expected_count + 1))
        assert len({row.track_id for row in rows} & candidates[user]) == expected_count
        assert all(math.isfinite(row.model_score) for row in rows)
        assert rows == sorted(rows, key=lambda row: -row.model_score)
    return {
        user: {row.track_id for row in rows} for user, rows in recommendations.items()
    }, candidates


def test_recommendations_outperform_random_baseline(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    recommendations, candidates = validate_and_get_recommendations(
        spark, data_dir, str(tmp_path)
    )
    positives = defaultdict(set)
    for row in split_train_test(data_dir)[1]:
        if LABELS.get(row["action_type"]) and row["track_id"] in candidates.get(
            row["user_id"], ()
        ):
            positives[row["user_id"]].add(row["track_id"])

    hit_rate = np.mean(
        [bool(recommendations[user] & tracks) for user, tracks in positives.items()]
    )
    baseline = np.mean(
        [10 * len(positives[user]) / len(candidates[user]) for user in positives]
    )
    assert hit_rate >= 20 * baseline
    assert len(set().union(*recommendations.values())) >= 1000
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == pytest.approx(
        {"testable_users": len(positives), "hit_rate": hit_rate}
    )


def test_recommendation_count_is_limited_by_small_catalog(
    spark, awkward_folder, tmp_path
):
    recommendations, _ = validate_and_get_recommendations(
        spark, awkward_folder, str(tmp_path)
    )
    assert len(recommendations["guest"]) < 10


def test_action_model_outperforms_user_mean_baseline(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    train_rows, test_rows = map(examples_in, split_train_test(data_dir))
    labels_by_user = defaultdict(list)
    for row in train_rows:
        labels_by_user[row["user_id"]].append(LABELS[row["action_type"]])
    labels_by_user[None] = [LABELS[row["action_type"]] for row in train_rows]
    baseline = [
        np.mean(labels_by_user.get(row["user_id"], labels_by_user[None]))
        for row in test_rows
    ]

    predictions = sorted(
        models.positive_action_model(spark, data_dir, str(tmp_path)).collect()
    )
    seqs, labels, probabilities = map(list, zip(*predictions))
    assert list(zip(seqs, labels)) == [
        (row["seq"], LABELS[row["action_type"]]) for row in test_rows
    ]
    auc = area_under_roc(labels, probabilities)
    assert auc > area_under_roc(labels, baseline) + 0.02
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == pytest.approx({"area_under_roc": auc})

    _, held_out = split_by_arrival(read_table(spark, data_dir, "interactions"))
    relabeled = held_out.withColumn("action_type", lit("skip"))
    examples = build_labeled_examples(relabeled, read_table(spark, data_dir, "tracks"))
    rescored = (
        ActionModel.load(spark, str(tmp_path))
        .score(examples)
        .select("seq", "probability")
    )
    probability_by_seq = dict(rescored.collect())
    assert [probability_by_seq[seq] for seq in seqs] == pytest.approx(probabilities)


def test_action_model_scores_every_edge_case_example(spark, awkward_folder):
    expected = [row["seq"] for row in examples_in(split_train_test(awkward_folder)[1])]
    predictions = sorted(models.positive_action_model(spark, awkward_folder).collect())
    assert [row.seq for row in predictions] == expected
    assert all(0 <= row.probability <= 1 for row in predictions)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centers = np.random.default_rng(seed).choice(points, 8, replace=False)
    for _ in range(50):
        distances = ((points[:, None] - centers) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        centers = np.array(
            [points[nearest == center].mean(axis=0) for center in set(nearest)]
        )
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_segmentation_cost_is_close_to_reference_k_means(
    spark, awkward_folder, tmp_path, dataset
):
    data_dir = awkward_folder if dataset == "awkward" else get_data_dir(dataset)
    genres = {
        row["track_id"]: row["genre"] for row in read_table_rows(data_dir, "tracks")
    }
    counts = defaultdict(Counter)
    for row in read_table_rows(data_dir, "interactions"):
        if (
            row["user_id"]
            and LABELS.get(row["action_type"])
            and genres.get(row["track_id"])
        ):
            counts[row["user_id"]][genres[row["track_id"]]] += 1
    active_user_counts = {
        user: per_genre for user, per_genre in counts.items() if per_genre.total() >= 5
    }
    count_matrix = pd.DataFrame(active_user_counts).fillna(0)
    genre_shares = (count_matrix / count_matrix.sum()).T

    output_dir = str(tmp_path / "means")
    members = (
        models.taste_segments(spark, data_dir, output_dir)
        .toPandas()
        .set_index("user_id")
    )
    centroids = genre_shares.groupby(members.segment).mean()
    distances = (
        (genre_shares - genre_shares.groupby(members.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert members.positive_rows.to_dict() == count_matrix.sum().to_dict()
    assert members.distance.to_dict() == pytest.approx(distances.to_dict(), abs=1e-9)
    assert set(members.segment) <= set(range(8))
    for segment, genre, share in spark.read.parquet(output_dir).collect():
        assert share == pytest.approx(centroids.loc[segment, genre])
    if len(genre_shares) >= 100:
        best_cost = min(k_means_cost(genre_shares.values, seed) for seed in range(10))
        assert distances.sum() <= 1.25 * best_cost


def test_consecutive_tracks_in_held_out_sessions_have_similar_embeddings(spark):
    listens = read_table(spark, get_data_dir("sf0.01"), "listens").dropna(
        subset="track_id"
    )
    training = listens.where("session_id % 5 <> 0")
    embeddings = train_session_embeddings(training).collect()
    vectors = {row.track_id: np.array(row.embedding) for row in embeddings}
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )

    held_out = listens.where("session_id % 5 = 0").orderBy(
        "session_id", "item_in_session"
    )
    plays = [row for row in held_out.collect() if row.track_id in vectors]
    pairs = [
        (vectors[first.track_id], vectors[second.track_id])
        for first, second in zip(plays, plays[1:])
        if first.session_id == second.session_id and first.track_id != second.track_id
    ]
    positive_scores = [first @ second for first, second in pairs]
    negative_scores = [
        pairs[i][0] @ pairs[i - len(pairs) // 2][1] for i in range(len(pairs))
    ]
    assert (
        area_under_roc(
            [1] * len(pairs) + [0] * len(pairs), positive_scores + negative_scores
        )
        > 0.65
    )


def test_factorize_returns_one_vector_per_sharded_hot_key(spark):
    ratings = [
        (f"fan{user}", item, 1.0)
        for user in range(8)
        for item in range(user % 2, 24, 2)
    ]
    ratings_df = frame(spark, ratings, "fan string, item long, strength double")
    factors = factorize(ratings_df, "fan", "item", 2, shard_size=5, maxIter=8)
    user_factors = factors.rows.collect()
    item_factors = factors.columns.collect()
    assert (len(user_factors), len(item_factors)) == (8, 24)
    scores = [
        np.dot(dict(user_factors)["fan0"], vector) for _, vector in sorted(item_factors)
    ]
    assert min(scores[0::2]) > max(scores[1::2])


def test_keys_with_colliding_32_bit_hashes_get_distinct_vectors(spark, monkeypatch):
    users = spark.range(300_000).selectExpr("'fan' || id AS fan")
    users_by_hash = users.groupBy(expr("hash(fan, 0L)")).agg(
        collect_list("fan").alias("fans")
    )
    colliding_users = users_by_hash.where("size(fans) > 1").first().fans
    ratings = [(user, item, 1.0) for item, user in enumerate(colliding_users)]
    ratings_df = frame(spark, ratings, "fan string, item long, strength double")
    first, second = factorize(ratings_df, "fan", "item", 2).rows.collect()
    assert first.vector != second.vector
    monkeypatch.setattr(factor_limits, "MAX_IDS", 1)
    with pytest.raises(OverflowError, match="fan needs 2 ids"):
        factorize(ratings_df, "fan", "item", 2)


def test_segmentation_uses_separate_feature_for_each_of_100_genres(spark):
    tracks = spark.range(100).selectExpr("id AS track_id", "'genre' || id AS genre")
    plays = tracks.selectExpr(
        "string(track_id) AS user_id", "track_id", "'play' AS action_type"
    )
    members = segment_users(plays, tracks, segments=100, min_rows=1).members.collect()
    assert len({row.segment for row in members}) == 100


def test_top_recommendation_can_come_from_sixth_ranked_artist(spark):
    affinities = [("fan", artist, 0.2 - artist / 100) for artist in range(6)]
    tracks = [(n, n, 9 - n, 1.0 if n == 5 else 0.1, None) for n in range(6)]
    track_schema = (
        "track_id long, artist_id long, fans long, appeal double, vector array<float>"
    )
    model = TrackModel(
        frame(spark, [], "user_id string, vector array<float>"),
        frame(spark, affinities, "user_id string, artist_id long, taste double"),
        frame(spark, tracks, track_schema),
    )
    history = frame(spark, [("fan", 99)] * 10, "user_id string, track_id long")
    assert model.recommend(history, count=1).first().track_id == 5
