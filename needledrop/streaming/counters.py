"""Play counters over the listen topic. Every event counts as a play, regardless of its page."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, struct, when

from needledrop import schemas
from needledrop.analytics.changelog import restore_counts, to_messages
from needledrop.functions.payloads import payload_error, with_payload
from needledrop.functions.scoring import has_user_id
from needledrop.plans.workspace import cached
from needledrop.sinks.tables import AppendTable, KeyedTable
from needledrop.sinks.views import presenter
from needledrop.sources.events import decode_listens, decode_schemaless
from needledrop.sources.topics import FolderTopic, Topic
from needledrop.streaming.jobs import (
    JobSettings,
    StreamJob,
    drain,
    start_materialized_view,
)
from needledrop.streaming.keyed_state import (
    foreach_batch_with_totals,
    initial_rows,
    start_running_totals,
)
from needledrop.streaming.ordering import BY_ARRIVAL

# Per counter: the payload field it groups by, its changelog topic and its per-event message.
COUNTER_FIELDS = {"user": "userId", "artist": "artist"}
CHANGELOG_TOPICS = {"user": "user-counts", "artist": "artist-counts"}
COUNTER_MESSAGES = {
    "user": "User %s has listened to %d songs.",
    "artist": "Artist %s has been played %d times.",
}

_COUNTER_KEYS = ["counter", "counter_key"]
_USER_COUNT_SCHEMA = schemas.fields(user_id=schemas.TEXT, songplays=schemas.LONG)
_MALFORMED_RECORD_SCHEMA = schemas.extend_schema(schemas.RECORD, reason=schemas.TEXT)


def start_identified_counts(records: DataFrame, settings: JobSettings) -> StreamJob:
    """Count plays per signed-in user, and write malformed records to `unreadable_records`."""
    job = StreamJob(records.sparkSession, "identified_play_counts", settings)
    counts_table = KeyedTable(
        job.spark, f"{job.folder}/counts", _USER_COUNT_SCHEMA, ["user_id"]
    )
    malformed_table = AppendTable(
        job.spark, f"{job.folder}/unreadable", _MALFORMED_RECORD_SCHEMA
    )
    job.offer_view(job.name, counts_table)
    job.outputs["unreadable_records"] = malformed_table.read

    def write_batch(
        unparsed_batch: DataFrame, updated_totals: DataFrame, batch_id: int
    ) -> None:
        counts_table.upsert(updated_totals, batch_id)
        with_reason = unparsed_batch.withColumn("reason", payload_error("record_value"))
        malformed_table.append(with_reason.filter("reason IS NOT NULL"), batch_id)

    decoded = with_payload(
        records, schemas.select_fields(schemas.LISTEN_PAYLOAD, "userId")
    ).select(
        col("payload.userId").alias("user_id"),
        when(col("payload").isNull(), struct(*schemas.RECORD.names)).alias("no_object"),
    )
    totals = (
        decoded.filter(has_user_id())
        .groupBy("user_id")
        .agg(count("*").alias("songplays"))
    )
    unparsed_records = decoded.filter("no_object IS NOT NULL").select("no_object.*")
    return foreach_batch_with_totals(job, unparsed_records, totals, write_batch)


def start_location_counts(
    records: DataFrame, settings: JobSettings, mode: str = "update"
) -> StreamJob:
    """Count all records per location. Malformed records are counted under a null location."""
    by_location = decode_listens(records, "location").groupBy("location")
    totals = by_location.agg(count("*").alias("event_count"))
    return start_materialized_view(
        "location_counts", totals, ["location"], settings, mode=mode
    )


def start_play_counter(
    records: DataFrame, settings: JobSettings, counter: str = "user"
) -> StreamJob:
    """Emit the running play count per 'user' or 'artist', and a message, for every event."""
    field = COUNTER_FIELDS[counter]
    key = schemas.COLUMN_NAMES.get(field, field)
    display_key = coalesce(key, lit("None"))
    message = format_string(COUNTER_MESSAGES[counter], display_key, "songplays")
    columns = [*schemas.RECORD_POSITION, key, "songplays", message.alias("message")]
    return start_running_totals(
        f"{counter}_play_counter",
        decode_listens(records, field, on_bad="drop"),
        [key],
        BY_ARRIVAL,
        {"songplays": lit(1)},
        lambda df: df.select(*columns),
        settings,
    )


def changelog_folders(spark: SparkSession, folder: str) -> dict[str, Topic]:
    """Return a file-backed changelog topic under `folder` for each counter."""
    topics = CHANGELOG_TOPICS.items()
    return {
        counter: FolderTopic(spark, f"{folder}/{topic}") for counter, topic in topics
    }


def start_counters(
    records: DataFrame,
    settings: JobSettings,
    changelogs: Mapping[str, Topic] | None = None,
    restore_from: DataFrame | None = None,
) -> StreamJob:
    """Maintain per-user and per-artist play counts in a single pass over the stream.

    Outputs are `play_counters` (both counters), `user_plays` and `artist_plays`. Updates are
    published to each counter's topic in `changelogs`. To recover from state loss, pass those
    topics' records to a new job as `restore_from`; they are applied once, in the first batch.
    """
    job = StreamJob(records.sparkSession, "play_counters", settings)
    plays = decode_listens(records, *COUNTER_FIELDS.values(), on_bad="drop").selectExpr(
        "stack(2, 'user', user_id, 'artist', artist) AS (counter, counter_key)",
        "0L AS restored_count",
        "1L AS songplays",
    )
    restored = None if restore_from is None else _restore_counters(restore_from)
    totals = (
        plays.unionByName(initial_rows(job, restored, plays.schema))
        .groupBy(*_COUNTER_KEYS)
        .agg(*[F.sum(name).alias(name) for name in ("restored_count", "songplays")])
    )
    table = KeyedTable(job.spark, job.folder, totals.schema, _COUNTER_KEYS)
    job.offer_view(job.name, table)
    for counter in COUNTER_FIELDS:
        job.offer_view(f"{counter}_plays", table, partial(one_counter, counter=counter))

    def write_batch(updated_totals: DataFrame, batch_id: int) -> None:
        with cached(updated_totals):
            if table.has(batch_id):
                drain(updated_totals)
            table.upsert(updated_totals, batch_id)
            # A replayed batch republishes the same values, which is safe for a changelog.
            for counter, topic in (changelogs or {}).items():
                topic.publish(to_messages(one_counter(updated_totals, counter)))

    return job.each_result(totals, write_batch, "update")


@presenter
def one_counter(counts: DataFrame, counter: str) -> DataFrame:
    return counts.filter(col("counter") == counter).select("counter_key", "songplays")


def _restore_counters(changelog: DataFrame) -> DataFrame:
    counter_by_topic = {topic: counter for counter, topic in CHANGELOG_TOPICS.items()}
    return (
        restore_counts(changelog.filter(col("topic").isin(*counter_by_topic)))
        .replace(counter_by_topic, subset="topic")
        .selectExpr(
            "topic AS counter",
            "counter_key",
            "songplays AS restored_count",
            "songplays",
        )
    )


def start_song_counts_view(records: DataFrame, settings: JobSettings) -> StreamJob:
    """Maintain `user_song_counts`: record counts per user, with malformed records under null.

    The topic is registered as the temp view `listen_documents`, with a single schemaless column,
    `data`. Any aggregate query over it can be materialized in the same way.
    """
    documents = decode_schemaless(records)
    documents.createOrReplaceTempView("listen_documents")
    query = """
        SELECT from_json(data, 'userId STRING').userId AS user_id, count(*) AS total_songs
        FROM {listen_documents}
        GROUP BY user_id
    """
    # Bind the query to this stream, since another job in the session may replace the temp view.
    totals = records.sparkSession.sql(query, listen_documents=documents)
    return start_materialized_view("user_song_counts", totals, ["user_id"], settings)
