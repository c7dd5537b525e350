"""Several streams run as one application: they start, stop and fail together."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlane.sources import fs

log = logging.getLogger(__name__)

#: How often a stream that is to keep running looks for new input.
KEEP_RUNNING = {"processingTime": "1 second"}


def supervise(queries: list[StreamingQuery], asked_to_stop: Callable[[], bool], poll_seconds: float = 0.5) -> None:
    """Keep ``queries`` running, with or without input, until asked to stop or until one ends.

    Then all are stopped, and a failure is raised.  Each resumes from its checkpoint when
    started again.
    """
    try:
        while all(q.isActive for q in queries) and not asked_to_stop():
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            log.info("stopping %s", q.name or q.id)
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def stop_file(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Stop once a file or folder exists at ``path``, which anyone who can write there may create."""
    return lambda: fs.exists(spark, path)


def caught_up(queries: list[StreamingQuery]) -> Callable[[], bool]:
    """Stop once each query, in this order, has processed all input that is there.

    A query that reads another one's output comes after it.
    """
    def wait() -> None:
        for q in queries:
            q.processAllAvailable()
    pool = ThreadPoolExecutor(1)
    waiting = pool.submit(wait)
    pool.shutdown(wait=False)
    return waiting.done
