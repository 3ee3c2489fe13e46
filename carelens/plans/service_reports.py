"""Service-level reports over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import checks, service, summaries
from carelens.session import work_dir
from carelens.sources.sinks import write_parquet
from carelens.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


def latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum latency per service."""
    return service.latency_stats(_requests(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p95 and p99 latency per service by the rank rule."""
    return service.latency_percentiles(_requests(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median, p95 and p99 per service and day."""
    return service.approx_latency_percentiles(_requests(spark, tables_dir))


def availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of requests served successfully per service."""
    return service.availability(_requests(spark, tables_dir))


def throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per second per service over its event-time span."""
    return service.throughput(_requests(spark, tables_dir))


def latest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's 1,000 most recent requests."""
    return service.latest_requests(_requests(spark, tables_dir), 1000)


def running_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running requests per second every 200 requests per service."""
    return service.running_throughput(_requests(spark, tables_dir), 200)


def service_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic, failures, availability, latency and transactions per service."""
    return service.service_daily_report(_requests(spark, tables_dir))


def latency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two latency rule sets per service."""
    reqs = _requests(spark, tables_dir)
    return checks.latency_checks(service.latency_stats(reqs), service.latency_percentiles(reqs))


def latency_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p99 margin below 50 ms, risk and spare instances per service."""
    return checks.latency_headroom(service.latency_percentiles(_requests(spark, tables_dir)))


_DISTINCT = "r AS (SELECT DISTINCT * FROM requests)"

LATENCY_STATS_SQL = f"""
WITH {_DISTINCT}
SELECT service, count(latency_ms)::BIGINT AS measured, coalesce(avg(latency_ms), 0.0) AS avg_latency_ms,
       coalesce(max(latency_ms), 0.0) AS max_latency_ms
FROM r GROUP BY service
"""

_RANKED = f"""{_DISTINCT},
v AS (SELECT service, latency_ms, row_number() OVER (PARTITION BY service ORDER BY latency_ms) - 1 AS pos,
             count(*) OVER (PARTITION BY service) AS n
      FROM r WHERE latency_ms IS NOT NULL),
p AS (SELECT s.service, coalesce(max(v.n), 0)::BIGINT AS measured,
        coalesce(max(CASE WHEN v.pos = least(floor(v.n * 0.95::DOUBLE), v.n - 1) THEN v.latency_ms END), 0.0) AS p95_latency_ms,
        coalesce(max(CASE WHEN v.pos = least(floor(v.n * 0.99::DOUBLE), v.n - 1) THEN v.latency_ms END), 0.0) AS p99_latency_ms
      FROM (SELECT DISTINCT service FROM r) s LEFT JOIN v ON s.service = v.service GROUP BY s.service)"""

LATENCY_PERCENTILES_SQL = f"WITH {_RANKED} SELECT * FROM p"

AVAILABILITY_SQL = f"""
WITH {_DISTINCT}
SELECT service, count(*)::BIGINT AS requests, (count(*) FILTER (WHERE NOT ok))::BIGINT AS failed,
       100.0 * (count(*) - count(*) FILTER (WHERE NOT ok)) / count(*) AS availability_pct
FROM r GROUP BY service
"""

THROUGHPUT_SQL = f"""
WITH {_DISTINCT}
SELECT service, count(*)::BIGINT AS requests, min(event_time) AS first_time, max(event_time) AS last_time,
       CASE WHEN max(event_time) = min(event_time) THEN NULL
            ELSE count(*) / ((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6::DOUBLE) END AS throughput_rps
FROM r GROUP BY service
"""

LATEST_REQUESTS_SQL = f"""
WITH {_DISTINCT}
SELECT request_id, event_time, service, host, latency_ms, ok, status_code, n_transactions
FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY event_time DESC, request_id DESC) AS rn FROM r)
WHERE rn <= 1000
"""

RUNNING_THROUGHPUT_SQL = f"""
WITH {_DISTINCT},
o AS (SELECT service, event_time, row_number() OVER (PARTITION BY service ORDER BY event_time, request_id) - 1 AS position,
             min(event_time) OVER (PARTITION BY service) AS t0
      FROM r)
SELECT service, position::BIGINT AS position, event_time AS at_time,
       (epoch_us(event_time) - epoch_us(t0)) / 1e6::DOUBLE AS elapsed_s,
       CASE WHEN epoch_us(event_time) = epoch_us(t0) THEN NULL
            ELSE position / ((epoch_us(event_time) - epoch_us(t0)) / 1e6::DOUBLE) END AS running_rps
FROM o WHERE position > 0 AND position % 200 = 0
"""

SERVICE_DAILY_REPORT_SQL = f"""
WITH {_DISTINCT},
d AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM r),
v AS (SELECT service, day, latency_ms, row_number() OVER (PARTITION BY service, day ORDER BY latency_ms) - 1 AS pos,
             count(*) OVER (PARTITION BY service, day) AS n
      FROM d WHERE latency_ms IS NOT NULL),
p AS (SELECT service, day,
        max(CASE WHEN pos = least(floor(n * 0.95::DOUBLE), n - 1) THEN latency_ms END) AS p95,
        max(CASE WHEN pos = least(floor(n * 0.99::DOUBLE), n - 1) THEN latency_ms END) AS p99
      FROM v GROUP BY 1, 2),
b AS (SELECT service, day, count(*) AS requests, count(*) FILTER (WHERE NOT ok) AS failed,
        coalesce(avg(latency_ms), 0.0) AS avg_latency_ms, coalesce(max(latency_ms), 0.0) AS max_latency_ms,
        sum(n_transactions) AS transactions
      FROM d GROUP BY 1, 2)
SELECT b.service, b.day, b.requests::BIGINT AS requests, b.failed::BIGINT AS failed,
       100.0 * (b.requests - b.failed) / b.requests AS availability_pct, b.avg_latency_ms,
       coalesce(p.p95, 0.0) AS p95_latency_ms, coalesce(p.p99, 0.0) AS p99_latency_ms, b.max_latency_ms,
       b.transactions::BIGINT AS transactions
FROM b LEFT JOIN p ON b.service = p.service AND b.day = p.day
"""

LATENCY_CHECKS_SQL = f"""
WITH {_RANKED},
s AS (SELECT service, coalesce(avg(latency_ms), 0.0) AS a, coalesce(max(latency_ms), 0.0) AS mx FROM r GROUP BY service),
m AS (SELECT s.service, s.a, p.p95_latency_ms AS p95, p.p99_latency_ms AS p99, s.mx FROM s JOIN p ON s.service = p.service)
SELECT service, 'percentiles' AS rule_set, a AS avg_latency_ms, p95 AS p95_latency_ms, p99 AS p99_latency_ms,
       mx AS max_latency_ms, a < 50 AND p95 < 55 AND p99 < 60 AS passed FROM m
UNION ALL
SELECT service, 'max', a, p95, p99, mx, a < 50 AND mx < 60 FROM m
"""

LATENCY_HEADROOM_SQL = f"""
WITH {_RANKED}
SELECT service, p99_latency_ms, 50.0 - p99_latency_ms AS margin_ms,
       CASE WHEN p99_latency_ms < 50 THEN 'low' ELSE 'high' END AS risk,
       CASE WHEN p99_latency_ms < 50 THEN 0 ELSE 1 END AS spare_instances
FROM p
"""


def latency_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency percentiles per service, week and month from stored hourly summaries."""
    path = f"{work_dir(spark, 'latency-history')}/hours"
    write_parquet(summaries.hourly_latencies(_requests(spark, tables_dir)), path)
    return summaries.period_latencies(spark.read.parquet(path))


LATENCY_HISTORY_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM requests WHERE latency_ms IS NOT NULL AND NOT isnan(latency_ms)),
p AS (SELECT service, unnest(['week', 'month']) AS period, event_time AT TIME ZONE 'UTC' AS moment, latency_ms FROM r)
SELECT service, period, date_trunc(period, moment)::DATE AS period_start, count(*)::BIGINT AS measured, max(latency_ms) AS max_latency_ms
FROM p GROUP BY 1, 2, 3
"""
