"""Remove duplicate records caused by producer retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from needledrop import schemas
from needledrop.functions.times import MICROS_PER_SECOND, arrival_order, floor_to
from needledrop.operators.joins import null_safe_join
from needledrop.plans.workspace import materialize
from needledrop.sinks.tables import AppendTable
from needledrop.streaming.jobs import JobSettings, StreamJob
from needledrop.streaming.keyed_state import foreach_batch_with_totals

_SLOT_KEYS = ["fingerprint", "slot"]
# Sentinel slot for null timestamps. It cannot collide, as other slots start on a whole second.
_NULL_TIMESTAMP_SLOT = -1
# Slots are hashed into this many buckets to bound the broadcast size for any batch.
_BUCKETS = 2**20
_FINGERPRINT_EXPR = """unhex(sha2(concat(
    coalesce(sha2(record_key, 256), '-'), coalesce(sha2(record_value, 256), '-')), 256))"""


def start_retry_filter(
    records: DataFrame,
    settings: JobSettings,
    within_seconds: int = 600,
    memory_seconds: int | None = None,
) -> StreamJob:
    """Append each record unless the same key and value arrived at most `within_seconds` before.

    Unlike with `dropDuplicatesWithinWatermark`, a dropped duplicate extends the deduplication
    window. Duplicates are first aggregated to one row per time slot of `within_seconds`, since only
    the first occurrence in a slot can be kept. Fingerprints stay in state indefinitely unless
    `memory_seconds`, the maximum lag of one partition behind the others, is set.
    """
    window_micros = within_seconds * MICROS_PER_SECOND
    job = StreamJob(records.sparkSession, "deduplicated_records", settings)
    output_table = AppendTable(job.spark, f"{job.folder}/records", schemas.RECORD)
    job.outputs[job.name] = output_table.read
    micros = unix_micros("broker_time")
    fingerprinted = records.withColumns(
        {
            "fingerprint": expr(_FINGERPRINT_EXPR),
            "micros": micros,
            "slot": _slot_of(micros, window_micros),
        }
    )

    def deduplicate_batch(batch: DataFrame, totals: DataFrame, batch_id: int) -> None:
        # A single occurrence after an empty slot is always kept, so avoid shuffling its totals.
        duplicate_slots = totals.filter(
            "all_copies > 1 OR (all_copies = 1 AND last_before IS NOT NULL)"
        )
        if memory_seconds is None:
            duplicate_slots = materialize(duplicate_slots)
            unique, candidates = _split_duplicate_candidates(batch, duplicate_slots)
            deduplicated = unique.unionByName(
                _first_copies_after_gap(candidates, duplicate_slots, window_micros)
            )
        else:
            # Slots evicted from state have no totals, so any record may be a duplicate.
            deduplicated = _first_copies_after_gap(
                batch,
                _with_expired_slots(duplicate_slots, batch, window_micros),
                window_micros,
            )
        output_table.append(deduplicated, batch_id)

    slot_totals = _count_copies_per_slot(fingerprinted, within_seconds, memory_seconds)
    return foreach_batch_with_totals(job, fingerprinted, slot_totals, deduplicate_batch)


def _count_copies_per_slot(
    records: DataFrame, within_seconds: int, memory_seconds: int | None
) -> DataFrame:
    """Count records per fingerprint and slot, and track the previous slot's latest timestamp."""
    window_micros = within_seconds * MICROS_PER_SECOND
    exploded = records.select(
        "fingerprint", "micros", explode(lit([0, 1])).alias("ahead")
    )
    slot_start = floor_to(col("micros"), window_micros) + expr(
        f"ahead * {window_micros}L"
    )
    exploded = exploded.withColumn("start", timestamp_micros(slot_start))
    if memory_seconds is not None:
        # Allow two extra slots: `start` can be up to one slot ahead of its record or one behind.
        exploded = exploded.withWatermark(
            "start", f"{memory_seconds + 2 * within_seconds} seconds"
        )
    totals = exploded.groupBy("fingerprint", "start").agg(
        expr("count_if(ahead = 0)").alias("all_copies"),
        expr("max(if(ahead = 1, micros, NULL))").alias("last_before"),
    )
    slot = _slot_of(unix_micros("start"), window_micros).alias("slot")
    return totals.select("fingerprint", slot, "all_copies", "last_before")


def _split_duplicate_candidates(
    batch: DataFrame, duplicate_slots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the batch into unique records and duplicate candidates without shuffling it.

    Candidates share a hash bucket with one of `duplicate_slots`. False positives only add work.
    """
    bucket = pmod(xxhash64(*_SLOT_KEYS), lit(_BUCKETS))
    duplicate_buckets = broadcast(
        duplicate_slots.select(bucket.alias("bucket")).distinct()
    )
    batch = batch.withColumn("bucket", bucket)
    unique = batch.join(duplicate_buckets, "bucket", "left_anti").select(
        *schemas.RECORD.names
    )
    return unique, batch.join(duplicate_buckets, "bucket", "left_semi")


def _with_expired_slots(
    duplicate_slots: DataFrame, batch: DataFrame, window_micros: int
) -> DataFrame:
    """Add `last_before` from the batch itself, so expired slots are still deduplicated within it."""
    next_slots = batch.selectExpr(
        "fingerprint", f"slot + {window_micros}L AS slot", "micros AS last_before"
    )
    return (
        duplicate_slots.unionByName(next_slots, allowMissingColumns=True)
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.max("all_copies").alias("all_copies"),
            F.max("last_before").alias("last_before"),
        )
    )


def _first_copies_after_gap(
    batch: DataFrame, duplicate_slots: DataFrame, window_micros: int
) -> DataFrame:
    """Return the first record of each new slot, if it follows a gap longer than `window_micros`.

    Payloads are shuffled only once, because the join reuses the aggregation's partitioning.
    """
    record = struct(*arrival_order(), "topic", "record_key", "record_value")
    slots = batch.groupBy(*_SLOT_KEYS).agg(
        F.min(record).alias("first"), count("*").alias("copies")
    )
    return (
        null_safe_join(slots, duplicate_slots, _SLOT_KEYS, "left", never_null=True)
        .withColumn("silence", expr("first.broker_micros - last_before"))
        .filter(
            f"nvl(all_copies = copies, true) AND nvl(silence > {window_micros}, true)"
        )
        .selectExpr("first.*", "timestamp_micros(first.broker_micros) AS broker_time")
        .select(*schemas.RECORD.names)
    )


def _slot_of(micros: Column, window_micros: int) -> Column:
    return coalesce(floor_to(micros, window_micros), lit(_NULL_TIMESTAMP_SLOT))
