"""Patient feed messages: acceptance, typing, copies and the quarantine.

The same functions serve batch reads of the feed table and streaming reads of the
topics. A re-sent message carries the same text under a new offset, so accepted
messages are made distinct by a SHA-256 digest of their text (32 bytes of state
per message in a stream instead of the text itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.functions import feed as ff
from carelens.functions.common import pct, seconds_between, utc_date
from carelens.operators.percentiles import rank_percentiles

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def topic_rows(feed: DataFrame, topic: str) -> DataFrame:
    return feed.where(F.col("topic") == topic)


def with_parsed(feed: DataFrame) -> DataFrame:
    """Add ``_v``, the message parsed once as VARIANT (NULL when not complete JSON).

    The parse is the output of a one-element ``explode``: a filter on ``_v`` cannot
    be pushed below it, so the optimizer cannot copy the parse into every branch of
    the acceptance rules (a plain projection would be inlined into the filter).

    JSON allows an object to repeat a key; its last value counts. Spark refuses such objects
    unless the session says otherwise, so this sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return feed.select("*", F.explode(F.array(ff.parsed("value"))).alias("_v"))


def accepted(feed: DataFrame) -> DataFrame:
    """Messages that pass all four acceptance rules (with their parsed ``_v``)."""
    p = with_parsed(feed)
    return p.where(ff.reject_reason("value", F.col("_v")).isNull())


def typed_events(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages of ``topic`` as typed rows plus ``_digest`` of the text (and the
    message columns listed in ``keep``).

    event_time is the message timestamp; other columns take the field of the same
    name and are NULL when absent, JSON null or of another JSON type.
    """
    v = F.col("_v")
    cols = []
    for name, kind in schemas.FEED_FIELDS[topic]:
        out = "event_time" if name == "timestamp" else name
        cols.append(ff.typed(v, name, kind).alias(out))
    return accepted(topic_rows(messages, topic)).select(
        F.sha2(F.col("value"), 256).alias("_digest"), *cols, *(keep or []))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct message text (re-sent copies and re-read rows removed)."""
    return events.dropDuplicates(["_digest"]).drop("_digest")


def patient_events(feed: DataFrame) -> DataFrame:
    """One row per patient and event time with the fields of its newest accepted message of
    each topic, and which topics had one.

    Every message is read once and shuffled at most once: tasks first keep only the newest
    message per event and topic.
    """
    topics = {schemas.ADMISSIONS_TOPIC: "admission", schemas.VITALS_TOPIC: "vitals", schemas.LABS_TOPIC: "labs"}
    v, newest = F.col("_v"), F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    messages = accepted(feed.where(F.col("topic").isin(*topics))).select(
        ff.typed(v, "patient_id", "long").alias("patient_id"), ff.typed(v, "timestamp", "datetime").alias("event_time"),
        *[F.when(F.col("topic") == topic, F.struct(newest.alias("at"), F.struct(
            *[ff.typed(v, name, kind).alias(name) for name, kind in schemas.FEED_FIELDS[topic][2:]]).alias("fields"))).alias(part)
          for topic, part in topics.items()])
    events = messages.groupBy("patient_id", "event_time").agg(
        *[F.max_by(f"{part}.fields", f"{part}.at").alias(part) for part in topics.values()])
    return events.select("patient_id", "event_time", *[F.col(part).isNotNull().alias(f"has_{part}") for part in topics.values()],
                         *[f"{part}.{name}" for topic, part in topics.items() for name, _ in schemas.FEED_FIELDS[topic][2:]])


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected messages with the first reason, one row per (topic, partition, offset)."""
    return (with_parsed(feed).withColumn("reason", ff.reject_reason("value", F.col("_v")))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(MESSAGE_KEY)
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason"))


def schema_compliance(feed: DataFrame) -> DataFrame:
    """Per topic and overall ('all'): distinct messages, compliant ones and the percent."""
    ok = None
    for topic, fields in schemas.FEED_FIELDS.items():
        test = ff.complies(F.col("value"), fields, F.col("_v"))
        ok = F.when(F.col("topic") == topic, test) if ok is None else ok.when(F.col("topic") == topic, test)
    # Judged first, so that copies are removed from keys and verdicts, not from whole messages.
    msgs = (with_parsed(feed).select(*MESSAGE_KEY, ok.otherwise(F.lit(False)).alias("_ok"))
            .dropDuplicates(MESSAGE_KEY))

    def summary(df):
        return df.agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_ok")).alias("compliant"))
    per_topic = summary(msgs.groupBy("topic"))
    out = per_topic.unionByName(per_topic.agg(
        F.lit("all").alias("topic"), F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.sum("compliant"), F.lit(0)).cast("bigint").alias("compliant")))
    return out.withColumn("compliance_pct",
                          F.try_divide(F.col("compliant").cast("double") * 100.0, F.col("messages").cast("double")))


DAY_SECONDS = 86_400


def lateness(feed: DataFrame, late_after_s: int = DAY_SECONDS) -> DataFrame:
    """Per topic and UTC day of broker time: accepted messages, median, p99 and maximum
    delay from the message timestamp to the broker time (seconds), and the share later
    than ``late_after_s``. One row per distinct (topic, partition, offset)."""
    msgs = accepted(feed.dropDuplicates(MESSAGE_KEY))
    delays = msgs.select(
        "topic", utc_date("kafka_ts").alias("day"),
        seconds_between(F.col("kafka_ts"), ff.typed(F.col("_v"), "timestamp", "datetime")).alias("delay_s"))
    base = delays.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > F.lit(late_after_s)).alias("_late"))
    p = rank_percentiles(delays, ["topic", "day"], "delay_s",
                         {"p50_delay_s": 0.5, "p99_delay_s": 0.99}).drop("measured")
    return base.join(p, ["topic", "day"], "left").select(
        "topic", "day", "messages", "p50_delay_s", "p99_delay_s", "max_delay_s",
        pct(F.col("_late"), F.col("messages")).alias("late_share_pct"))
