"""Turning records into keyless JSON messages and delivering them to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# JSON options: keep NULL fields as JSON null, dates as YYYY-MM-DD.
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def json_messages(df: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """(topic, value): each row as a JSON object with the columns as fields."""
    columns = columns or df.columns
    return df.select(F.lit(topic).alias("topic"),
                     F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS).alias("value"))


def publish(messages: DataFrame, folder: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Deliver (topic, value) messages without keys.

    With ``bootstrap_servers`` they go to the Kafka topics (needs the
    spark-sql-kafka connector); otherwise they are appended to
    ``folder/topic=<name>/`` as text files with one message per line.
    """
    if bootstrap_servers:
        (messages.select("topic", F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
        return
    if not folder:
        raise ValueError("give a folder or Kafka bootstrap servers")
    messages.select("topic", "value").write.mode("append").partitionBy("topic").text(folder)


def read_published(spark, folder: str) -> DataFrame:
    """Messages written by :func:`publish` to a folder, as (topic, value)."""
    return spark.read.text(folder).select("topic", "value")
