"""Run named queries, streaming jobs and publishers from the command line."""

import inspect
import json
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from needledrop.analytics.topic_health import build_ingestion_report
from needledrop.functions.times import TICKS_PER_SECOND
from needledrop.publishing.files import publish_folder
from needledrop.publishing.frames import publish_frames
from needledrop.publishing.player import publish_actions
from needledrop.publishing.webcam import publish_jpeg_folder
from needledrop.queries.registry import named_queries
from needledrop.session import build_session
from needledrop.sinks.archive import TARGET_FILE_BYTES
from needledrop.sinks.tables import open_table
from needledrop.sinks.views import Transform, open_view
from needledrop.sources.catalog import playable_tracks
from needledrop.sources.database import import_catalog
from needledrop.sources.events import (
    BAD_PAYLOAD_POLICIES,
    decode_interactions,
    decode_listens,
)
from needledrop.sources.tables import read_table
from needledrop.sources.topics import START_POLICIES, FolderTopic, KafkaTopic, Topic
from needledrop.streaming import counters, ingest, listening, preferences, windows
from needledrop.streaming.archiving import archive_topic
from needledrop.streaming.console import start_tail
from needledrop.streaming.jobs import JobSettings, StreamJob
from needledrop.streaming.recommender import start_recommender
from needledrop.streaming.retries import start_retry_filter

JobStarter = Callable[..., StreamJob]


def _with_decoder(decode: Transform, start: JobStarter) -> JobStarter:
    return lambda records, settings, **options: start(
        decode(records), settings, **options
    )


# Jobs whose only input is a topic's records.
TOPIC_JOBS: dict[str, JobStarter] = {
    "user-interactions": _with_decoder(
        decode_interactions, preferences.user_view().start
    ),
    "artist-preferences": _with_decoder(
        decode_interactions, preferences.artist_view().start
    ),
    "track-revenue": _with_decoder(decode_interactions, preferences.track_view().start),
    "interaction-ingest": ingest.start_interaction_ingest,
    "listen-ingest": ingest.start_listen_ingest,
    "play-counter": counters.start_play_counter,
    "identified-counts": counters.start_identified_counts,
    "location-counts": counters.start_location_counts,
    "song-counts-view": counters.start_song_counts_view,
    "window-updates": _with_decoder(decode_listens, windows.start_window_updates),
    "closed-windows": _with_decoder(decode_listens, windows.start_closed_windows),
    "sessions": _with_decoder(decode_listens, listening.start_sessions),
    "hourly-chart": _with_decoder(decode_listens, listening.start_hourly_chart),
    "artist-listeners": _with_decoder(decode_listens, listening.start_artist_listeners),
    "spike-alerts": listening.start_spike_alerts,
    "quarantine": ingest.start_quarantine,
    "retry-filter": start_retry_filter,
    "watch-listens": _with_decoder(decode_listens, start_tail),
    "watch-revenue": _with_decoder(
        decode_interactions, preferences.start_revenue_watch
    ),
}

_WINDOW_OPTIONS = {
    "--window": {
        "dest": "length",
        "default": windows.WINDOW_LENGTH,
        "help": "a window's length",
    },
    "--unit": {
        "choices": list(TICKS_PER_SECOND),
        "default": "seconds",
        "help": "the unit of ts",
    },
}
_WATCH_OPTIONS = {
    "--rows": {"type": int, "default": 20, "help": "rows to show of each batch"},
    "--truncate": {"action": "store_true", "help": "shorten long values"},
}
# Job-specific flags, forwarded as keyword arguments.
JOB_OPTIONS = {
    "play-counter": {
        "--counter": {"choices": list(counters.COUNTER_FIELDS), "default": "user"}
    },
    "location-counts": {
        "--mode": {"choices": ["update", "complete"], "default": "update"}
    },
    "listen-ingest": {"--on-bad": {"choices": BAD_PAYLOAD_POLICIES, "default": "keep"}},
    "window-updates": _WINDOW_OPTIONS
    | {
        "--slide": {"help": "time between windows"},
        "--watermark": {"help": "longest lateness"},
    },
    "closed-windows": _WINDOW_OPTIONS
    | {"--watermark": {"default": windows.WATERMARK_DELAY}},
    "watch-listens": _WATCH_OPTIONS,
    "watch-revenue": _WATCH_OPTIONS,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("needledrop").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        options.run(build_session(local_cores=options.local), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="needledrop", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    query = subparsers.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    query.add_argument("name", choices=sorted(named_queries()), metavar="NAME")
    query.add_argument("--tables", required=True, help="the folder of tables")
    query.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    query.set_defaults(run=_run_query)

    stream = subparsers.add_parser(
        "stream", help="run a job on a topic, resuming where it stopped"
    )
    stream.set_defaults(run=_run_stream)
    job_subparsers = stream.add_subparsers(dest="job", required=True)
    job_parsers = {
        name: job_subparsers.add_parser(name)
        for name in ("recommender", "counters", *TOPIC_JOBS)
    }
    for name, job_parser in job_parsers.items():
        _add_reader_options(job_parser)
        _add_job_options(job_parser)
        job_options = [
            job_parser.add_argument(flag, **kwargs)
            for flag, kwargs in JOB_OPTIONS.get(name, {}).items()
        ]
        job_parser.set_defaults(passed_on=[option.dest for option in job_options])
    job_parsers["recommender"].add_argument(
        "--tables",
        required=True,
        help="folder with the catalog and any saved_recommendations",
    )
    job_parsers["counters"].add_argument(
        "--restore-from",
        nargs="+",
        default=[],
        metavar="TOPIC",
        help="changelogs to start from",
    )

    archive = subparsers.add_parser(
        "archive", help="store a topic by date and merge small files"
    )
    _add_reader_options(archive)
    archive.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )
    archive.add_argument(
        "--grace", type=float, default=0, help="seconds to keep replaced files"
    )
    archive.set_defaults(run=_archive)

    read = subparsers.add_parser(
        "read", help="read a view that a job keeps, even while it runs"
    )
    read.add_argument(
        "view", help="OUTPUT/NAME: the job's output folder and the view's name"
    )
    read.add_argument(
        "--stored", action="store_true", help="read a table's folder as it is stored"
    )
    read.add_argument(
        "--output", help="a new folder for a copy; without it, rows are shown"
    )
    read.set_defaults(run=_read_view)

    superseded = subparsers.add_parser(
        "superseded", help="list a table's folders that can go"
    )
    superseded.add_argument("table", help="the table's folder")
    superseded.set_defaults(run=_list_superseded)

    publish = subparsers.add_parser(
        "publish", help="put actions, frames, JPEGs or files on a topic"
    )
    publish.add_argument("what", choices=["actions", "frames", "jpegs", "files"])
    publish.add_argument("folder", help="the folder of tables, or of the files")
    publish.add_argument(
        "--ordered", action="store_true", help="send actions in order of time"
    )
    publish.add_argument(
        "--rejects", help="folder for the list of images that can't be decoded"
    )
    _add_topic_options(publish)
    publish.set_defaults(run=_publish, batch_size=None)

    catalog_import = subparsers.add_parser(
        "import-catalog", help="copy the catalog out of a database"
    )
    catalog_import.add_argument(
        "--connection", required=True, type=_load_json_file, help="JDBC options file"
    )
    catalog_import.add_argument(
        "--tables", required=True, help="the folder for the three new tables"
    )
    catalog_import.set_defaults(run=_import_catalog)
    return parser


def _add_topic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="a topic folder, or a name with --kafka"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--kafka-settings", type=_load_json_file, help="JSON file of client properties"
    )


def _add_reader_options(parser: ArgumentParser) -> None:
    _add_topic_options(parser)
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder for its position and state"
    )
    parser.add_argument("--start", choices=START_POLICIES, default="earliest")
    parser.add_argument(
        "--batch-size", type=int, help="most files or Kafka records in a batch"
    )


def _add_job_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--continuous", action="store_true", help="keep running until stopped"
    )
    parser.add_argument(
        "--interval", default=JobSettings.interval, help="time between batches"
    )
    parser.add_argument(
        "--show", action="store_true", help="show each output at the end"
    )
    parser.add_argument(
        "--watch",
        type=int,
        default=0,
        metavar="ROWS",
        help="show the tables after each batch",
    )


def _load_json_file(path: str) -> dict[str, str]:
    """Load options from a JSON file, which keeps credentials out of the process list."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _open_topic(spark: SparkSession, options: Namespace, name: str) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, name, options.kafka_settings, options.batch_size
        )
    return FolderTopic(spark, name, files_per_batch=options.batch_size)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(named_queries()[options.name](spark, options.tables), options.output)


def _read_view(spark: SparkSession, options: Namespace) -> None:
    folder, _, name = options.view.rstrip("/").rpartition("/")
    source = (
        open_table(spark, options.view)
        if options.stored
        else open_view(spark, folder, name)
    )
    _write_or_show(source.read(), options.output)


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    for part in open_table(spark, options.table).superseded():
        print(part.path)


def _archive(spark: SparkSession, options: Namespace) -> None:
    records = _open_topic(spark, options, options.topic).stream(
        options.start, options.checkpoint
    )
    settings = JobSettings(options.output, options.checkpoint)
    archive_topic(records, settings, options.file_bytes, options.grace)


def _import_catalog(spark: SparkSession, options: Namespace) -> None:
    import_catalog(spark, options.connection, options.tables)


def _publish(spark: SparkSession, options: Namespace) -> None:
    topic = _open_topic(spark, options, options.topic)
    folder = options.folder
    if options.what == "actions":
        actions = read_table(spark, folder, "player_actions")
        published = publish_actions(
            actions, playable_tracks(spark, folder), topic, options.ordered
        )
    elif options.what == "frames":
        frames = read_table(spark, folder, "camera_frames")
        published, _ = publish_frames(frames, "image_bytes", topic, options.rejects)
    elif options.what == "jpegs":
        published, _ = publish_jpeg_folder(folder, topic, options.rejects)
    else:
        published = publish_folder(folder, topic)
    build_ingestion_report(published).orderBy("partition_id").show()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    with _handle_stop_signals() as stop_requested:
        job = _start_job(spark, options).wait(until=stop_requested)
    if options.show:
        for name in job.outputs:
            print(name)
            job.read(name).show()


@contextmanager
def _handle_stop_signals() -> Iterator[threading.Event]:
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _start_job(spark: SparkSession, options: Namespace) -> StreamJob:
    open_topic = partial(_open_topic, spark, options)
    records = open_topic(options.topic).stream(options.start, options.checkpoint)
    trigger_args = options.continuous, options.interval
    settings = JobSettings(
        options.output, options.checkpoint, *trigger_args, options.watch
    )
    if options.job == "recommender":
        load_catalog = partial(playable_tracks, spark, options.tables)
        saved_recommendations = read_table(
            spark, options.tables, "saved_recommendations", missing_ok=True
        )
        return start_recommender(records, load_catalog, settings, saved_recommendations)
    if options.job == "counters":
        topic_prefix = "" if options.kafka else f"{options.output}/changelogs/"
        changelogs = {
            key: open_topic(topic_prefix + name)
            for key, name in counters.CHANGELOG_TOPICS.items()
        }
        restore_dfs = [open_topic(name).read() for name in options.restore_from]
        restore_df = reduce(DataFrame.unionByName, restore_dfs) if restore_dfs else None
        return counters.start_counters(records, settings, changelogs, restore_df)
    job_kwargs = {name: getattr(options, name) for name in options.passed_on}
    return TOPIC_JOBS[options.job](records, settings, **job_kwargs)
