"""Free and paid subscription periods as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, struct

from needledrop.functions.scoring import has_user_id
from needledrop.functions.times import is_valid_epoch
from needledrop.operators.running import next_value, running_count, with_running_values
from needledrop.plans.workspace import materialize_with_count

LEVELS = ("free", "paid")


def build_subscription_periods(listens: DataFrame) -> DataFrame:
    """Collapse each user's consecutive events with the same `level` into one row per period.

    Events are ordered by `ts` and `seq`. A period is valid from its first event until the next
    period starts; the current period has a null `valid_to`. Events with a missing user ID, an
    unknown level or an invalid timestamp are not counted and do not end a period.
    """
    is_valid = has_user_id() & col("level").isin(*LEVELS) & is_valid_epoch(col("ts"))
    # In reverse order, the next row is the previous event and the count gives the remaining events.
    with_previous_level = with_running_values(
        listens.filter(is_valid).select("user_id", "ts", "seq", "level"),
        ["user_id"],
        [bitwise_not("ts"), bitwise_not("seq")],
        level_before=next_value("level"),
        events_left=running_count(),
    )
    period_starts, period_count = materialize_with_count(
        with_previous_level.filter("level IS DISTINCT FROM level_before")
    )
    periods = with_running_values(
        period_starts,
        ["user_id"],
        ["ts", "seq"],
        period_count,
        period_number=running_count(),
        following=next_value(struct("ts", "events_left")),
    )
    return periods.selectExpr(
        "user_id",
        "period_number",
        "level",
        "ts AS valid_from",
        "following.ts AS valid_to",
        "events_left - coalesce(following.events_left, 0) AS event_count",
    )
