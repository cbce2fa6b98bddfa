"""Match plays to the like, dislike or skip that followed them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    struct,
    unix_micros,
    when,
)

from needledrop import schemas
from needledrop.functions.times import MICROS_PER_SECOND, floor_to
from needledrop.operators.running import running_min, with_running_values
from needledrop.sinks.tables import KeyedTable
from needledrop.sinks.views import presenter
from needledrop.streaming.jobs import JobSettings, StreamJob
from needledrop.streaming.keyed_state import foreach_update

REACTIONS = ("like", "dislike", "skip")

_USER_TRACK_KEYS = ["user_id", "track_id"]
_SLOT_KEYS = [*_USER_TRACK_KEYS, "slot"]
_REACTION_SCHEMA = schemas.fields(
    reaction_micros=schemas.LONG, reaction_id=schemas.LONG, reaction=schemas.TEXT
)
_MATCH_SCHEMA = schemas.fields(
    action_id=schemas.LONG,
    user_id=schemas.TEXT,
    track_id=schemas.LONG,
    first=_REACTION_SCHEMA,
)


def start_reaction_matches(
    actions: DataFrame, settings: JobSettings, within_seconds: int = 600
) -> StreamJob:
    """Start the `play_reactions` view: each play with its first reaction within `within_seconds`.

    Actions may arrive out of order, so none is dropped as late. State is keyed by user, track and
    time slot of `within_seconds`, and holds the slot's plays plus the reactions from that slot and
    the next. Each micro-batch matches the slots it updated, and a play keeps the earliest reaction
    found across all batches, if any.
    """
    window_micros = within_seconds * MICROS_PER_SECOND
    micros = unix_micros("acted_at")
    slot = floor_to(micros, window_micros)
    is_play = col("action_type") == "play"
    target_slots = when(is_play, array(slot)).otherwise(
        array(slot, slot - window_micros)
    )
    action = struct("action_id", "action_type", micros.alias("micros"))
    actions_by_slot = (
        actions.dropna(subset=_USER_TRACK_KEYS)
        .filter(col("action_type").isin("play", *REACTIONS))
        .withColumn("slot", explode(target_slots))
        .groupBy(*_SLOT_KEYS)
        .agg(collect_set(action).alias("actions"))
    )
    job = StreamJob(actions.sparkSession, "play_reactions", settings)
    matches = KeyedTable(
        job.spark,
        f"{job.folder}/matches",
        _MATCH_SCHEMA,
        ["action_id", *_USER_TRACK_KEYS],
        {"first": "min(first)"},
    )
    job.offer_view(job.name, matches, flat_matches)

    def upsert_matches(updated_slots: DataFrame, batch_id: int) -> None:
        slot_actions = updated_slots.select(*_SLOT_KEYS, inline("actions"))
        matches.upsert(_first_reactions(slot_actions, window_micros), batch_id)

    return foreach_update(job, actions_by_slot, upsert_matches)


@presenter
def flat_matches(matches: DataFrame) -> DataFrame:
    reaction_columns = ["first.reaction_id", "first.reaction", "first.reaction_micros"]
    return matches.select("action_id", *_USER_TRACK_KEYS, *reaction_columns)


def _first_reactions(actions: DataFrame, window_micros: int) -> DataFrame:
    """As-of join each play to its next reaction, using a running minimum in reverse time order."""
    is_play = col("action_type") == "play"
    reaction = when(~is_play, struct("micros", "action_id", "action_type"))
    order_by = [-col("micros"), is_play, "action_id"]
    plays = with_running_values(
        actions, _SLOT_KEYS, order_by, next=running_min(reaction)
    ).filter(is_play)
    delay = col("next.micros") - col("micros")
    first = struct(delay, "next.action_id", "next.action_type").cast(_REACTION_SCHEMA)
    return plays.select(
        "action_id",
        *_USER_TRACK_KEYS,
        when(delay <= window_micros, first).alias("first"),
    )
