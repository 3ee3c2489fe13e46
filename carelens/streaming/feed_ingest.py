"""Ingest of the three patient feed topics, with a quarantine for rejected messages.

For one topic, two queries read the same source: one appends typed, distinct
events; the other appends rejected messages with their reason. Each has its own
checkpoint, so both restart independently and exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import feed
from carelens.streaming.runner import append_to_parquet


def events_stream(messages: DataFrame, topic: str, copy_horizon: str | None = None) -> DataFrame:
    """Typed distinct events of ``topic``. Copies are found by the digest of the message
    text.

    By default the state holds one digest per distinct message, for good: exact however
    late a copy is re-sent. With ``copy_horizon`` (for example ``"7 days"``) a digest is
    kept that long in broker time (``kafka_ts``), which bounds the state; copies re-sent
    later than that are no longer recognised. Event timestamps play no part, so messages
    whose own timestamp is late are kept either way.
    """
    if copy_horizon is None:
        return feed.distinct_events(feed.typed_events(messages, topic))
    typed = feed.typed_events(messages.withWatermark("kafka_ts", copy_horizon), topic, keep=["kafka_ts"])
    return typed.dropDuplicatesWithinWatermark(["_digest"]).drop("_digest", "kafka_ts")


def quarantine_stream(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Rejected messages (of ``topic``, or all topics) with the first failed rule."""
    src = messages if topic is None else feed.topic_rows(messages, topic)
    return feed.quarantine(src)


def start_ingest(messages: DataFrame, topic: str, events_path: str, quarantine_path: str,
                 checkpoint_root: str, available_now: bool = True,
                 copy_horizon: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the events and quarantine queries of one topic."""
    ev = append_to_parquet(events_stream(messages, topic, copy_horizon), events_path, f"{checkpoint_root}/events",
                           available_now=available_now)
    qu = append_to_parquet(quarantine_stream(messages, topic), quarantine_path, f"{checkpoint_root}/quarantine",
                           available_now=available_now)
    return ev, qu
