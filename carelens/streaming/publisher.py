"""A live generated patient feed at a chosen rate.

Spark's rate source emits ``patients_per_second`` sequence numbers per second; each
becomes a patient id and its admission, vitals and lab messages are generated from
hashed draws (``operators.synthetic``) and delivered to the three topics -- Kafka
when bootstrap servers are given, otherwise a folder per topic.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import synthetic


def start_patient_feed(spark: SparkSession, patients_per_second: int, checkpoint: str,
                       folder: str | None = None, bootstrap_servers: str | None = None,
                       first_patient_id: int = 100_000, seed: int = synthetic.SEED) -> StreamingQuery:
    ids = (spark.readStream.format("rate").option("rowsPerSecond", patients_per_second).load()
           .select((F.col("value") + F.lit(first_patient_id)).alias("patient_id"),
                   F.col("timestamp").alias("send_time")))
    messages = synthetic.feed_messages(ids, seed).select("topic", "value")
    if bootstrap_servers:
        return (messages.select("topic", F.col("value").cast("binary").alias("value")).writeStream
                .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint).start())
    if not folder:
        raise ValueError("give a folder or Kafka bootstrap servers")
    return (messages.writeStream.format("text").partitionBy("topic").option("path", folder)
            .option("checkpointLocation", checkpoint).start())
