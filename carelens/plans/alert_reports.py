"""Monitoring alerts and scaling signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import alerts, service
from carelens.sources.tables import read_table


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for sustained shuffle spill (10 min) and data drift (5 min)."""
    return alerts.sustained_alerts(read_table(spark, tables_dir, "metric_samples"))


def capacity_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale out / in / hold per service and five-minute window."""
    return alerts.capacity_signal(read_table(spark, tables_dir, "metric_samples"),
                                  read_table(spark, tables_dir, "requests"))


SUSTAINED_ALERTS_SQL = """
WITH rules(alert, severity, metric, lim, min_s) AS (VALUES
  ('HighShuffleSpill', 'warning', 'spark_shuffle_spill_memory', 1e9, 600),
  ('HighDataDrift', 'critical', 'data_drift_score', 0.2, 300)),
s AS (SELECT m.*, r.alert, r.severity, r.min_s,
        coalesce(m.reading > r.lim AND NOT isnan(m.reading), false) AS above
      FROM metric_samples m JOIN rules r ON m.metric = r.metric),
l AS (SELECT *, lag(event_time) OVER w AS pt, lag(above) OVER w AS pa FROM s
      WINDOW w AS (PARTITION BY instance, metric ORDER BY event_time, sample_id)),
st AS (SELECT *, CASE WHEN above AND (pt IS NULL OR NOT pa OR epoch_us(event_time) - epoch_us(pt) > 60000000)
                 THEN 1 ELSE 0 END AS start FROM l),
n AS (SELECT *, sum(start) OVER (PARTITION BY instance, metric ORDER BY event_time, sample_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM st),
g AS (SELECT alert, severity, min_s, service, instance, metric, run, min(event_time) AS started_at,
             max(event_time) AS ended_at, count(*)::BIGINT AS samples, max(reading) AS peak_reading
      FROM n WHERE above GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT alert, severity, service, instance, started_at, ended_at, samples, peak_reading FROM g
WHERE epoch_us(ended_at) - epoch_us(started_at) >= min_s * 1000000
"""

CAPACITY_SIGNAL_SQL = """
WITH cpu AS (SELECT service, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, avg(reading) AS cpu_percent
             FROM metric_samples WHERE metric = 'cpu_percent' AND reading IS NOT NULL AND NOT isnan(reading) GROUP BY 1, 2),
r AS (SELECT DISTINCT * FROM requests),
v AS (SELECT service, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, latency_ms,
             row_number() OVER (PARTITION BY service, time_bucket(INTERVAL 5 MINUTE, event_time) ORDER BY latency_ms) - 1 AS pos,
             count(*) OVER (PARTITION BY service, time_bucket(INTERVAL 5 MINUTE, event_time)) AS n
      FROM r WHERE latency_ms IS NOT NULL),
p AS (SELECT service, window_start, max(CASE WHEN pos = least(floor(n * 0.95::DOUBLE), n - 1) THEN latency_ms END) AS p95
      FROM v GROUP BY 1, 2)
SELECT cpu.service, cpu.window_start, cpu.cpu_percent, p.p95 AS p95_latency_ms,
       CASE WHEN cpu.cpu_percent > 80 OR p.p95 > 45 THEN 'scale_out'
            WHEN cpu.cpu_percent < 30 AND p.p95 < 30 THEN 'scale_in' ELSE 'hold' END AS action
FROM cpu JOIN p ON cpu.service = p.service AND cpu.window_start = p.window_start
"""


def resource_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak CPU and memory use per service and day."""
    return service.resource_utilization(read_table(spark, tables_dir, "metric_samples"))


RESOURCE_UTILIZATION_SQL = """
SELECT service, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
  avg(reading) FILTER (metric = 'cpu_percent') AS avg_cpu_percent, max(reading) FILTER (metric = 'cpu_percent') AS peak_cpu_percent,
  avg(reading) FILTER (metric = 'memory_percent') AS avg_memory_percent,
  max(reading) FILTER (metric = 'memory_percent') AS peak_memory_percent
FROM metric_samples
WHERE metric IN ('cpu_percent', 'memory_percent') AND reading IS NOT NULL AND NOT isnan(reading)
GROUP BY 1, 2
"""


def autoscaling_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances each service would have run under the scaling rules, between 1 and 3."""
    return alerts.replay_scaling(capacity_signal(spark, tables_dir))


AUTOSCALING_REPLAY_SQL = f"""
WITH s AS ({CAPACITY_SIGNAL_SQL}),
l AS (SELECT service, window_start, action,
        list(CASE action WHEN 'scale_out' THEN 1 WHEN 'scale_in' THEN -1 ELSE 0 END) OVER
          (PARTITION BY service ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS steps FROM s)
SELECT service, window_start, action,
  CAST(list_reduce(list_prepend(1, steps), lambda a, b: greatest(1, least(3, a + b))) AS INTEGER) AS instances
FROM l
"""
