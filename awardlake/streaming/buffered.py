"""Long-running delivery that flushes by size or time and tolerates raw zone write failures.

A query on a short trigger validates messages and buffers them in a consumer's spool. Each flush
writes the whole buffer as one batch, so a low-volume stream produces one file per minute while a
burst is flushed promptly. A flush can be late by up to one trigger interval plus one micro-batch,
and can exceed the size threshold by that micro-batch.
"""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.operators import transform
from awardlake.sources import files
from awardlake.streaming import delivery, runner
from awardlake.streaming.spool import Consumer

log = logging.getLogger(__name__)

DELIVERY_FAILED = "delivery_failed"


@dataclass(frozen=True)
class BufferConfig:
    """Flush thresholds (payload bytes and elapsed time) and retry settings for failed flushes."""

    size_bytes: int = 64 * 1024 * 1024
    interval_seconds: float = 60
    retry_seconds: float = 300
    first_pause_seconds: float = 1
    trigger: str = "2 seconds"


class BufferedDelivery:
    """Buffers and delivers any stream with ``payload`` and ``arrived_at`` columns.

    If raw zone writes fail for the whole retry period, the batch's records go to the error zone
    as ``delivery_failed``. If that also fails, the job stops without losing data.
    """

    def __init__(
        self,
        messages: DataFrame,
        target: delivery.Zones,
        buffer_config: BufferConfig = BufferConfig(),
        sleep: Callable[[float], None] = time.sleep,
    ):
        self.spark = messages.sparkSession
        self.into = target
        self.buffering = buffer_config
        self.sleep = sleep
        self.consumer = Consumer(
            transform.validate_payloads(messages),
            target.checkpoint,
            "buffered-delivery",
        )
        self._due = None

    def run(self, stop: threading.Event) -> None:
        """Deliver until ``stop`` is set, then flush the remaining records."""
        self.consumer.process(self._stage)
        runner.run(
            self.consumer.writer,
            interval=self.buffering.trigger,
            meanwhile=self._flush_if_due,
            stop=stop,
        )
        self.flush()

    def flush(self) -> None:
        """Deliver all available records."""
        self.consumer.run(self._stage)

    def _flush_if_due(self, has_progressed: bool) -> None:
        if has_progressed:
            row_count, size_bytes = (
                self.consumer.waiting()
                .agg(F.count("*"), F.sum(F.octet_length("payload")))
                .first()
            )
            if (size_bytes or 0) >= self.buffering.size_bytes:
                self._due = time.monotonic()
            elif row_count and not self._due:
                self._due = time.monotonic() + self.buffering.interval_seconds
        if self._due and time.monotonic() >= self._due:
            self.consumer.process(self._stage)
            self._due = None

    def _stage(self, validated_df: DataFrame) -> dict[str, str]:
        """Stage a batch, retrying raw zone failures with exponential backoff."""
        backoff_seconds = self.buffering.first_pause_seconds
        deadline = None
        while True:
            try:
                staging_path = delivery.stage_valid_rows(
                    validated_df, "arrived_at", self.into.raw
                )
                # A committed batch cannot be rerouted to the error zone, so create its partitions first.
                partition_dirs = [
                    f"{self.into.raw}/{name}"
                    for name in files.list_child_names(self.spark, staging_path)
                ]
                files.make_folders(self.spark, *partition_dirs)
                break
            except (PySparkException, Py4JJavaError, OSError) as error:
                deadline = deadline or time.monotonic() + self.buffering.retry_seconds
                if (remaining_seconds := deadline - time.monotonic()) <= 0:
                    log.error(
                        "The raw zone is still failing; the waiting records go to the error zone"
                    )
                    failed_df = validated_df.fillna(DELIVERY_FAILED, "error_type")
                    return {
                        self.into.errors: delivery.stage_error_rows(
                            failed_df, self.into.errors
                        )
                    }
                log.warning(
                    "Writing to the raw zone failed and will be tried again: %s", error
                )
                self.sleep(min(backoff_seconds, remaining_seconds))
                backoff_seconds *= 2
        return {
            self.into.raw: staging_path,
            self.into.errors: delivery.stage_error_rows(validated_df, self.into.errors),
        }
