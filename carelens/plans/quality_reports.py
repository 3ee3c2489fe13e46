"""Data-quality reports: completeness, drift, feed schema compliance and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import feed, quality
from carelens.schemas import FEED_FIELDS
from carelens.sources.tables import read_table


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of filled admissions cells per column and overall."""
    return quality.completeness(read_table(spark, tables_dir, "admissions"))


def data_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of five measures between the first and the last admission month."""
    return quality.data_drift(read_table(spark, tables_dir, "admissions"))


def drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of each later admission month against the first, flagged at 0.2."""
    return quality.drift_by_month(read_table(spark, tables_dir, "admissions"))


def schema_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of feed messages whose fields fit their topic's schema."""
    return feed.schema_compliance(read_table(spark, tables_dir, "patient_feed"))


def data_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift, schema compliance and completeness verdicts."""
    adm = read_table(spark, tables_dir, "admissions")
    return quality.quality_verdicts(quality.data_drift(adm),
                                    feed.schema_compliance(read_table(spark, tables_dir, "patient_feed")),
                                    quality.completeness(adm))


COMPLETENESS_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(admission_id) c1, count(patient_id) c2, count(hospital_code) c3, count(age) c4, count(gender) c5,
  count(blood_pressure) c6, count(cholesterol) c7, count(bmi) c8, count(diabetes) c9, count(hypertension) c10,
  count(medication_count) c11, count(length_of_stay) c12, count(discharge_destination) c13,
  count(readmitted_30_days) c14, count(admission_date) c15, count(discharge_date) c16 FROM admissions),
u AS (UNPIVOT c ON c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16 INTO NAME k VALUE nn),
names(k, column_name) AS (VALUES ('c1','admission_id'), ('c2','patient_id'), ('c3','hospital_code'), ('c4','age'),
  ('c5','gender'), ('c6','blood_pressure'), ('c7','cholesterol'), ('c8','bmi'), ('c9','diabetes'), ('c10','hypertension'),
  ('c11','medication_count'), ('c12','length_of_stay'), ('c13','discharge_destination'), ('c14','readmitted_30_days'),
  ('c15','admission_date'), ('c16','discharge_date'))
SELECT names.column_name, CASE WHEN n = 0 THEN 100.0 ELSE 100.0 * nn / n END AS completeness_pct
FROM u JOIN names USING (k)
UNION ALL
SELECT 'all', CASE WHEN max(n) = 0 THEN 100.0 ELSE 100.0 * sum(nn) / (max(n) * 16) END FROM u
"""

_PSI = """
l AS (
  SELECT date_trunc('month', admission_date)::DATE AS month, column_name, x FROM (
    SELECT admission_date, 'age' AS column_name, age::DOUBLE AS x FROM admissions
    UNION ALL SELECT admission_date, 'cholesterol', cholesterol::DOUBLE FROM admissions
    UNION ALL SELECT admission_date, 'bmi', bmi FROM admissions
    UNION ALL SELECT admission_date, 'length_of_stay', length_of_stay::DOUBLE FROM admissions
    UNION ALL SELECT admission_date, 'medication_count', medication_count::DOUBLE FROM admissions)
  WHERE admission_date IS NOT NULL AND x IS NOT NULL),
m0 AS (SELECT min(month) AS first, max(month) AS last FROM l),
st AS (SELECT column_name, min(x) AS a, max(x) AS b, (max(x) - min(x)) / 10.0 AS w FROM l, m0 WHERE month = first GROUP BY 1),
bn AS (SELECT l.month, l.column_name,
         CASE WHEN x < a THEN 0 WHEN x > b THEN 11 WHEN w = 0 THEN 1 WHEN x = b THEN 10
              ELSE least(1 + floor((x - a) / w), 10)::INT END AS bin
       FROM l JOIN st USING (column_name)),
cnt AS (SELECT month, column_name, bin, count(*) AS n FROM bn GROUP BY 1, 2, 3),
tot AS (SELECT month, column_name, sum(n) AS total FROM cnt GROUP BY 1, 2),
grid AS (SELECT month, column_name, bin FROM (SELECT DISTINCT month FROM l),
           (VALUES ('age'), ('cholesterol'), ('bmi'), ('length_of_stay'), ('medication_count')) c(column_name),
           range(0, 12) r(bin)),
sh AS (SELECT g.month, g.column_name, g.bin, tot.total,
         greatest(coalesce(cnt.n::DOUBLE / tot.total, 0.0), 1e-6) AS share
       FROM grid g LEFT JOIN cnt USING (month, column_name, bin) LEFT JOIN tot USING (month, column_name)),
base AS (SELECT column_name, bin, share AS p, total AS base_total FROM sh, m0 WHERE month = first),
psi AS (SELECT sh.month, sh.column_name, sum((share - p) * ln(share / p)) AS psi,
          coalesce(max(base_total), 0)::BIGINT AS baseline_values, coalesce(max(total), 0)::BIGINT AS current_values
        FROM sh JOIN base USING (column_name, bin) GROUP BY 1, 2)"""

DATA_DRIFT_SQL = f"""WITH {_PSI}
SELECT column_name, psi, baseline_values, current_values FROM psi, m0 WHERE month = last"""

DRIFT_BY_MONTH_SQL = f"""WITH {_PSI}
SELECT month, column_name, psi, psi >= 0.2 AS drifted FROM psi, m0 WHERE month > first"""

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def kind_check_sql(field: str, kind: str) -> str:
    """SQL condition: the JSON field ``field`` of ``j`` holds a value of ``kind``."""
    t = f"json_type(j, '$.{field}')"
    if kind in ("int", "long"):
        return f"{t} IN ('UBIGINT', 'BIGINT')"
    if kind == "double":
        return f"{t} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    if kind == "string":
        return f"{t} = 'VARCHAR'"
    s = f"json_extract_string(j, '$.{field}')"
    return f"({t} = 'VARCHAR' AND regexp_full_match({s}, '{_ISO}') AND TRY_CAST({s} AS TIMESTAMP) IS NOT NULL)"


def _compliance_sql() -> str:
    cases = []
    for topic, fields in FEED_FIELDS.items():
        conds = [f"(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL' OR {kind_check_sql(f, k)})"
                 for f, k in fields]
        cases.append(f"WHEN topic = '{topic}' THEN " + " AND ".join(conds))
    present = ("json_type(j, '$.patient_id') IS NOT NULL AND json_type(j, '$.patient_id') <> 'NULL' AND "
               "json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL'")
    return f"""
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *,
             CASE WHEN json_valid(value) THEN value END AS j FROM patient_feed),
c AS (SELECT topic, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT'
        AND {present} AND CASE {' '.join(cases)} ELSE false END, false) AS ok FROM d)
SELECT topic, count(*)::BIGINT AS messages, (count(*) FILTER (WHERE ok))::BIGINT AS compliant,
       100.0 * count(*) FILTER (WHERE ok) / count(*) AS compliance_pct FROM c GROUP BY topic
UNION ALL
SELECT 'all', count(*)::BIGINT, (count(*) FILTER (WHERE ok))::BIGINT, 100.0 * count(*) FILTER (WHERE ok) / count(*) FROM c
"""


SCHEMA_COMPLIANCE_SQL = _compliance_sql()

DATA_QUALITY_CHECKS_SQL = f"""
SELECT 'data_drift' AS "check", max(psi) AS value, 0.2::DOUBLE AS "limit", max(psi) < 0.2 AS passed FROM ({DATA_DRIFT_SQL})
UNION ALL SELECT 'schema_compliance_pct', compliance_pct, 99.5::DOUBLE, compliance_pct >= 99.5
  FROM ({SCHEMA_COMPLIANCE_SQL}) WHERE topic = 'all'
UNION ALL SELECT 'completeness_pct', completeness_pct, 99.0::DOUBLE, completeness_pct >= 99
  FROM ({COMPLETENESS_SQL}) WHERE column_name = 'all'
"""
