"""Incremental topic archiving with small-file compaction."""

import logging
import time

from pyspark.sql import DataFrame

from needledrop.sinks.archive import TARGET_FILE_BYTES, Archive
from needledrop.streaming.jobs import JobSettings, StreamJob

logger = logging.getLogger(__name__)


def archive_topic(
    records: DataFrame,
    settings: JobSettings,
    target_bytes: int = TARGET_FILE_BYTES,
    grace_seconds: float = 0,
) -> Archive:
    """Append available records to the archive in the job's output, compact small files, and stop.

    Superseded files from this run are deleted after `grace_seconds`, which should cover the longest
    running read. Those from earlier runs are only logged; `Archive.superseded` lists them.
    """
    if settings.continuous:
        raise ValueError(
            "an archive is merged between runs, so schedule the job instead"
        )
    job = StreamJob(records.sparkSession, "archive", settings)
    archive = Archive(job.spark, job.folder, records.schema)
    job.each_result(records, archive.append, "append").wait()
    if archive.merge(target_bytes):
        time.sleep(grace_seconds)
        archive.free()
    for part in archive.superseded():
        logger.info("%s has been replaced and can be removed", part.path)
    return archive
