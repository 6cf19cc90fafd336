"""Timeout for the Spark jobs submitted by a single thread."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RETRY_SECONDS = 0.1


@contextmanager
def deadline(spark: SparkSession, timeout_ms: int | None) -> Iterator[None]:
    """On timeout, cancel the jobs started in the block and raise ``TimeoutError``. 0 or None disables the timeout.

    Query planning cannot be cancelled but counts towards the timeout. A block that finishes late also raises.
    """
    if not timeout_ms:
        yield
        return
    sc = spark.sparkContext
    job_tag = f"deadline-{uuid.uuid4().hex}"
    finished = threading.Event()
    expired = threading.Event()

    def cancel_on_timeout() -> None:
        # The timeout may expire between two jobs of the same query, so keep cancelling until the block exits.
        while not finished.wait(
            _RETRY_SECONDS if expired.is_set() else timeout_ms / 1000
        ):
            expired.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception:
        if not expired.is_set():
            raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
    if expired.is_set():
        raise TimeoutError(f"The statement ran for more than {timeout_ms} ms")
