"""Update recommendations incrementally per batch, without reading any user's full profile.

An *offer* is an artist's score and first unseen track for a user. It depends only on that
user-artist pair, so a batch recomputes only the affected pairs. A user's recommendation is their
best active offer. If none is active, it is the best of the most recently expired offers, which
matches the user's last successful recommendation.

Events have the columns of scored interactions, a sortable `position`, a `countdown` that sorts in
reverse order, and `shelf_artist`, the track's artist in the catalog.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from needledrop import schemas
from needledrop.functions.times import iso_utc
from needledrop.operators.joins import null_safe_join, semi_join
from needledrop.operators.ranking import RankedItems, top_per_group
from needledrop.operators.running import running_max, running_sum, with_running_values
from needledrop.plans.workspace import materialize_with_metric
from needledrop.recommend.picks import USER_KEYS, USER_ARTIST_KEYS

_POSITION_SCHEMA = schemas.fields(
    micros=schemas.LONG, partition=schemas.INT, offset=schemas.LONG
)
_TRACK_COLUMNS = ["track_id", "track_name", "artist_name", "album_title", "unit_price"]

# One row per user and artist. The row with a null artist records an active user's last activity
# time and holds the recommendation that was `saved` before the job started.
OFFER_SCHEMA = schemas.fields(
    user_id=schemas.TEXT,
    artist_name=schemas.TEXT,
    batch=schemas.LONG,
    profile=schemas.fields(
        score=schemas.LONG, met=_POSITION_SCHEMA, seen=schemas.LONG_ARRAY
    ),
    standing=schemas.FLAG,
    offer=schemas.fields(
        lapsed=_POSITION_SCHEMA,
        negated_score=schemas.LONG,
        met=_POSITION_SCHEMA,
        track=schemas.select_fields(schemas.RECOMMENDATION, *_TRACK_COLUMNS),
    ),
    generated_at=schemas.TEXT,
    saved=schemas.RECOMMENDATION,
)
OFFER_MERGE_EXPRS = {
    "batch": "max(batch)",
    "profile": "max_by(profile, batch)",
    "standing": "max_by(standing, batch)",
    "offer": "max_by(offer, if(offer IS NULL, NULL, batch))",
    "generated_at": "max(generated_at)",
    "saved": "max(saved)",
}


def as_position(columns: list[Column]) -> Column:
    return struct(*columns).cast(_POSITION_SCHEMA)


def profile_totals(events: DataFrame) -> DataFrame:
    """Aggregate events into profile rows at the user, user-artist and user-artist-track levels."""
    profile_rows = expr("""inline(filter(array(
            struct(string(NULL) AS artist_name, bigint(NULL) AS track_id, 0 AS score,
                if(false, position, NULL) AS met, bigint(NULL) AS seen),
            struct(artist_name, NULL AS track_id, action_score AS score,
                position AS met, track_id AS seen),
            struct(nullif(shelf_artist, artist_name) AS artist_name, NULL AS track_id, 0 AS score,
                NULL AS met, track_id AS seen),
            struct(nvl2(track_id, shelf_artist, NULL) AS artist_name, track_id, 0 AS score,
                position AS met, NULL AS seen)
        ), (mark, number) -> number = 0 OR mark.artist_name IS NOT NULL))""")
    return (
        events.select(*USER_KEYS, profile_rows)
        .groupBy(*USER_ARTIST_KEYS, "track_id")
        .agg(
            count("*").alias("events"),
            F.sum("score").alias("score"),
            (F.max("score") > 0).alias("ever_pleased"),
            F.min("met").alias("met"),
            collect_set("seen").alias("seen"),
        )
    )


def recommendations_to_offers(recommendations: DataFrame) -> DataFrame:
    """Convert previously saved recommendations to `OFFER_SCHEMA` rows."""
    saved_struct = struct(*schemas.RECOMMENDATION.names).alias("saved")
    return _cast_to_offer_schema(recommendations.select(*USER_KEYS, saved_struct))


def offers_to_profiles(offers: DataFrame) -> DataFrame:
    """Extract liked artists from `OFFER_SCHEMA` rows, in the format of `profile_totals`."""
    return offers.select(*USER_ARTIST_KEYS, "profile.*").filter("score > 0")


def compute_offer_updates(
    events: DataFrame,
    totals: DataFrame,
    ranked_tracks: RankedItems,
    min_events: int,
    event_count: int,
) -> DataFrame:
    """Compute `OFFER_SCHEMA` rows from an event batch and the `profile_totals` rows it changed."""
    now = iso_utc(current_timestamp())
    is_active = (col("profile.score") > 0) & isnotnull("unseen")
    had_unseen = isnotnull("unseen") | (size("just_seen") > 0)
    may_have_expired = ~is_active & had_unseen & col("ever_pleased")
    pairs, maybe_expired_count = materialize_with_metric(
        _stock(totals, ranked_tracks), count_if(may_have_expired)
    )

    users = totals.filter(isnull("artist_name") & (col("events") >= min_events))
    offer = _offer(lit(None), col("profile.score"), col("unseen.track"))
    updates = [
        users.select(*USER_KEYS, now.alias("generated_at")),
        pairs.withColumns(
            {"standing": is_active, "offer": when(is_active, offer)}
            | {"generated_at": when(is_active, now)}
        ),
    ]
    if maybe_expired_count:
        expired_offers = _find_expired_offers(
            pairs.filter(may_have_expired), events, event_count
        )
        picked_in_batch = col("position") > col("first_try")
        updates.append(
            null_safe_join(
                expired_offers,
                _find_first_attempts(users, events, min_events),
                USER_KEYS,
            )
            .filter(picked_in_batch | col("was_active"))
            .withColumns(
                {"standing": lit(False), "generated_at": when(picked_in_batch, now)}
            )
        )
    return reduce(DataFrame.union, map(_cast_to_offer_schema, updates))


def best_offers(offers: DataFrame) -> DataFrame:
    """Select each user's recommendation from `OFFER_SCHEMA` rows."""
    timestamped_offer = struct("offer", "generated_at")
    per_user = offers.groupBy(*USER_KEYS).agg(
        F.max(when(isnull("artist_name"), col("generated_at"))).alias("active_at"),
        F.min(when(col("standing"), col("offer"))).alias("best"),
        F.min(when(isnotnull("offer.lapsed"), timestamped_offer)).alias("last"),
        F.max("saved").alias("saved"),
    )

    def build_recommendation(offer: Column, generated_at: Column) -> Column:
        score = (-offer["negated_score"]).cast("double")
        row = struct(
            *USER_KEYS,
            *[offer["track"][name] for name in _TRACK_COLUMNS],
            score,
            generated_at,
        )
        return when(
            isnotnull(offer) & isnotnull(generated_at), row.cast(schemas.RECOMMENDATION)
        )

    recommendation = coalesce(
        build_recommendation(col("best"), col("active_at")),
        build_recommendation(
            col("last.offer"), coalesce("last.generated_at", "active_at")
        ),
        "saved",
    )
    return (
        per_user.select(recommendation.alias("row"))
        .filter(isnotnull("row"))
        .select("row.*")
    )


def _cast_to_offer_schema(rows: DataFrame) -> DataFrame:
    input_columns = rows.columns
    return rows.selectExpr(
        *[
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in (
                (field.name, field.dataType) for field in OFFER_SCHEMA
            )
        ]
    )


def _offer(expiry: Column, score: Column, track: Column) -> Column:
    return struct(expiry.cast(_POSITION_SCHEMA), -score, "profile.met", track)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _stock(totals: DataFrame, ranked_tracks: RankedItems) -> DataFrame:
    """Return each pair's `profile`, first `unseen` track and tracks `just_seen` in this batch.

    With n tracks seen, the first unseen track, if any, is among the artist's top n + 1.
    """
    pairs = totals.filter("artist_name IS NOT NULL AND track_id IS NULL")
    ranks = pairs.selectExpr(
        *USER_ARTIST_KEYS, "explode(sequence(1L, size(seen) + 1)) AS shelf_rank"
    )
    join_keys = ["artist_name", "shelf_rank"]
    candidates = semi_join(ranked_tracks.items, ranks.select(*join_keys)).selectExpr(
        *join_keys,
        "track_id",
        f"struct({', '.join(_TRACK_COLUMNS[:-1])}, nvl(double(unit_price), 0) AS unit_price) AS track",
    )
    combined = _union_by_name(
        pairs.selectExpr(
            *USER_ARTIST_KEYS, "struct(score, met, seen) AS profile", "ever_pleased"
        ),
        pairs.selectExpr(
            *USER_ARTIST_KEYS, "explode(seen) AS track_id", "true AS is_seen"
        ),
        totals.filter("track_id IS NOT NULL").selectExpr(
            *USER_ARTIST_KEYS, "track_id", "met first_seen"
        ),
        ranks.join(candidates, join_keys),
    )
    track_keys = [*USER_ARTIST_KEYS, "track_id"]
    item_expr = "struct(shelf_rank, first_seen, track)"
    return (
        combined.repartition(*USER_ARTIST_KEYS)
        .groupBy(*track_keys)
        .agg(
            *[
                F.max(name).alias(name)
                for name in combined.columns
                if name not in track_keys
            ]
        )
        .groupBy(*USER_ARTIST_KEYS)
        .agg(
            F.max("profile").alias("profile"),
            F.max("ever_pleased").alias("ever_pleased"),
            expr(
                f"min(if(shelf_rank > 0 AND is_seen IS NULL, {item_expr}, NULL)) AS unseen"
            ),
            expr(
                f"""sort_array(collect_list(
                    if(shelf_rank > 0 AND first_seen IS NOT NULL, {item_expr}, NULL))) AS just_seen"""
            ),
        )
    )


def _find_expired_offers(
    pairs: DataFrame, events: DataFrame, event_count: int
) -> DataFrame:
    """For pairs with no active offer, return their last `offer` and the event that expired it.

    Earlier scores are recovered by subtracting event scores from the total in reverse order.
    """
    reverse_deltas = events.selectExpr(
        *USER_KEYS,
        "position",
        "countdown",
        """stack(2, artist_name, -bigint(action_score), nullif(shelf_artist, artist_name), 0L)
            AS (artist_name, change)""",
    )
    final_states = pairs.selectExpr(
        *USER_ARTIST_KEYS,
        "profile.score AS change",
        "struct(unseen IS NOT NULL AS lasts, array_max(just_seen.first_seen) AS until) AS stock",
    )
    score_history = with_running_values(
        _union_by_name(final_states, reverse_deltas.filter("artist_name IS NOT NULL")),
        USER_ARTIST_KEYS,
        ["countdown"],
        event_count,
        score=running_sum("change"),
        stocked=running_max("stock"),
    )
    expiry_events = (
        score_history.filter("position IS NOT NULL AND score > 0")
        .filter("stocked.lasts OR position <= stocked.until")
        .groupBy(*USER_ARTIST_KEYS)
        .agg(F.max(struct("position", "countdown", "score")).alias("moment"))
        .select(*USER_ARTIST_KEYS, "moment.*")
    )
    unseen_at_expiry = expr(
        "least(unseen, get(filter(just_seen, t -> t.first_seen >= position), 0))"
    )
    offer = _offer(col("countdown"), col("score"), unseen_at_expiry["track"])
    return null_safe_join(pairs, expiry_events, USER_ARTIST_KEYS).withColumn(
        "offer", offer
    )


def _find_first_attempts(
    users: DataFrame, events: DataFrame, min_events: int
) -> DataFrame:
    """Find each active user's first recommendation attempt in the batch (`first_try`).

    `was_active` indicates whether the user had reached `min_events` before the batch.
    """
    earliest_events = top_per_group(
        events.select(*USER_KEYS, "position"), USER_KEYS, ["position"], min_events
    )
    count_deltas = _union_by_name(
        users.select(*USER_KEYS, "events"), events.selectExpr(*USER_KEYS, "-1L events")
    )
    return (
        _union_by_name(count_deltas, earliest_events)
        .groupBy(*USER_KEYS)
        .agg(
            F.sum("events").alias("earlier"),
            expr("sort_array(collect_list(position)) firsts"),
        )
        .filter("earlier >= 0")
        .selectExpr(
            *USER_KEYS,
            f"earlier >= {min_events} AS was_active",
            f"firsts[int(greatest({min_events} - earlier - 1, 0))] AS first_try",
        )
    )
