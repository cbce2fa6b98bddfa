"""Recommend the track that maximizes price times a user's artist, album and genre affinity.

For equal affinity, the highest-priced track ranks first. Affinity is constant within a genre of an
album the user has interacted with, and within a genre across an artist's remaining albums. The
highest-priced track of each such group therefore gives an upper bound on the group's scores. A top
track known to be unseen sets a score threshold, and groups whose bound is below it are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from needledrop.functions.prices import exact_revenue
from needledrop.functions.scoring import MIN_INTERACTIONS
from needledrop.operators.joins import null_safe_join
from needledrop.operators.ranking import RankedItems, top_per_group
from needledrop.plans.workspace import materialize
from needledrop.recommend.picks import USER_KEYS, active_users

_OFFER_COLUMNS = [*USER_KEYS, "track_id", "affinity", "unit_price"]


def blended_picks(
    activity: DataFrame, catalog: DataFrame, min_events: int = MIN_INTERACTIONS
) -> DataFrame:
    """Return each active user's unseen track by a liked artist with the highest `revenue_score`.

    Event scores are attributed to the track's artist, album and genre in the catalog. A track's
    `affinity` is the sum of the user's three totals. Both affinity and price must be positive.
    """
    tracks = catalog.select("track_id", "artist_id", "album_id", "genre", "unit_price")
    tracks = materialize(tracks)
    track_scores = activity.groupBy(*USER_KEYS, "track_id").agg(
        F.sum("score").alias("score")
    )
    # Until the final join, `user_id` is a numeric surrogate key, which is cheaper to shuffle.
    surrogate_key = monotonically_increasing_id().alias("number")
    users = materialize(
        active_users(activity, min_events).select(*USER_KEYS, surrogate_key)
    )
    ratings = null_safe_join(track_scores, users, USER_KEYS).selectExpr(
        "number AS user_id", "track_id", "score"
    )
    ratings = materialize(ratings.join(tracks.drop("unit_price"), "track_id"))
    by_genre = ratings.filter("genre IS NOT NULL").groupBy(*USER_KEYS, "genre")
    genre_scores = materialize(by_genre.agg(F.sum("score").alias("genre_score")))
    seen_tracks = materialize(_seen_tracks_of_liked_artists(ratings))
    # Materialize first so that no task holds the sort buffers of both a join and the ranking.
    candidates = materialize(_select_candidates(tracks, seen_tracks, genre_scores))
    top_offers = _best_offer_per_user(candidates).withColumnRenamed("user_id", "number")
    return top_offers.join(users, "number").select(*_OFFER_COLUMNS, "revenue_score")


def _seen_tracks_of_liked_artists(ratings: DataFrame) -> DataFrame:
    """Return seen tracks of liked artists, with scores and seen id bounds per artist and album.

    Other artists' tracks only affect genre scores: they are not candidates and cannot exclude one.
    Events are already aggregated per track, so a window holds at most one artist's tracks.
    """
    artist_window = Window.partitionBy(*USER_KEYS, "artist_id")
    album_window = Window.partitionBy(*USER_KEYS, "artist_id", "album_id")
    artist_aggs = {"artist_score": F.sum("score"), "artist_low": F.min("track_id")}
    album_aggs = {
        "album_score": F.sum("score"),
        "album_low": F.min("track_id"),
        "album_high": F.max("track_id"),
    }
    return (
        ratings.withColumns(
            {name: agg.over(artist_window) for name, agg in artist_aggs.items()}
        )
        .filter("artist_score > 0")
        .withColumns({name: agg.over(album_window) for name, agg in album_aggs.items()})
        .drop("genre", "score")
    )


def _select_candidates(
    tracks: DataFrame, seen_tracks: DataFrame, genre_scores: DataFrame
) -> DataFrame:
    """Prune the tracks of each user's liked artists to the few that could rank first."""
    price_order = [-col("unit_price"), "track_id"]
    priced_tracks = tracks.filter("unit_price > 0")
    album_tracks = RankedItems.arrange(
        priced_tracks, ["album_id", "genre"], "track_id", price_order
    )
    top_album_tracks = _top_ranked_items(album_tracks)
    artist_albums = RankedItems.arrange(
        top_album_tracks, ["artist_id", "genre"], "album_id", price_order
    )

    albums = seen_tracks.filter("track_id = album_low")
    artists = seen_tracks.filter("track_id = artist_low")
    album_offers = albums.drop("track_id").join(top_album_tracks, "album_id")
    album_offers = album_offers.withColumn(
        "unseen", expr("track_id NOT BETWEEN album_low AND album_high")
    )
    album_offers = _with_affinity(album_offers, genre_scores).select(
        *_OFFER_COLUMNS, "album_id", "genre", "unseen"
    )
    album_offers = materialize(album_offers)
    baseline_offers = materialize(_best_offer_per_user(album_offers.filter("unseen")))
    thresholds = materialize(_score_thresholds(baseline_offers, genre_scores))

    possibly_seen = null_safe_join(
        album_offers.filter("NOT unseen"), thresholds, USER_KEYS, "left"
    )
    artist_offers = (
        null_safe_join(
            artists.select(*USER_KEYS, "artist_id", "artist_score"),
            thresholds,
            USER_KEYS,
            "left",
        )
        .join(_top_ranked_items(artist_albums), "artist_id")
        .filter(_meets_threshold("artist_score + greatest(top_genre_score, 0)"))
        .withColumn("album_score", lit(0))
    )
    return (
        baseline_offers.select(*_OFFER_COLUMNS)
        .unionByName(
            _find_first_unseen(album_tracks, possibly_seen, seen_tracks, "album_id")
        )
        .unionByName(
            _find_first_unseen(
                artist_albums,
                _with_affinity(artist_offers, genre_scores),
                albums,
                "artist_id",
            )
        )
    )


def _score_thresholds(baseline_offers: DataFrame, genre_scores: DataFrame) -> DataFrame:
    """Return each user's pruning threshold (`bar`) and `top_genre_score`, where available."""
    return (
        baseline_offers.unionByName(genre_scores, allowMissingColumns=True)
        .groupBy(*USER_KEYS)
        .agg(
            F.max("revenue_score").alias("bar"),
            F.max("genre_score").alias("top_genre_score"),
        )
    )


def _find_first_unseen(
    ranked_items: RankedItems, top_items: DataFrame, seen: DataFrame, join_key: str
) -> DataFrame:
    """Return the first unseen item of each group whose top item meets the threshold.

    `join_key` matches the rows of `seen` to those groups.
    """
    eligible_groups = top_items.filter(_meets_threshold("affinity")).select(
        *USER_KEYS, *ranked_items.keys, "affinity"
    )
    eligible_groups = materialize(eligible_groups)
    seen_in_groups = null_safe_join(
        seen,
        eligible_groups.select(*USER_KEYS, join_key),
        [*USER_KEYS, join_key],
        "left_semi",
    )
    return ranked_items.first_unseen(eligible_groups, seen_in_groups).select(
        *_OFFER_COLUMNS
    )


def _meets_threshold(affinity_expr: str) -> Column:
    """Check revenue against the threshold. Ties pass, since the lower track id breaks them."""
    return exact_revenue(expr(affinity_expr), col("unit_price")) >= zeroifnull("bar")


def _with_affinity(top_items: DataFrame, genre_scores: DataFrame) -> DataFrame:
    top_items = top_items.withColumn("affinity", expr("artist_score + album_score"))
    return (
        null_safe_join(top_items, genre_scores, [*USER_KEYS, "genre"], "left")
        .withColumn("affinity", expr("affinity + nvl(genre_score, 0)"))
        .filter("affinity > 0")
    )


def _top_ranked_items(ranked_items: RankedItems) -> DataFrame:
    return ranked_items.items.filter("shelf_rank = 1").drop("shelf_rank")


def _best_offer_per_user(offers: DataFrame) -> DataFrame:
    revenue = exact_revenue(col("affinity"), col("unit_price"))
    offers = offers.select(*_OFFER_COLUMNS, revenue.alias("revenue_score"))
    return top_per_group(
        offers, USER_KEYS, [desc("revenue_score"), "track_id"], 1
    ).drop("place")
