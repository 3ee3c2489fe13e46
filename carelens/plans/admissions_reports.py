"""Admissions reports: enrichment columns, cohort statistics, costs, shape and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import admissions as ops
from carelens.operators import occupancy, summaries
from carelens.sources.tables import read_table


def _admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "admissions")


def blood_pressure_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer systolic and diastolic values of every admissions line."""
    df = ops.split_blood_pressure(_admissions(spark, tables_dir))
    return df.select("admission_id", "blood_pressure", "systolic_bp", "diastolic_bp")


BLOOD_PRESSURE_SPLIT_SQL = r"""
SELECT admission_id, blood_pressure,
  CASE WHEN instr(blood_pressure, '/') > 0
        AND regexp_matches(regexp_replace(split_part(blood_pressure, '/', 1), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(split_part(blood_pressure, '/', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS systolic_bp,
  CASE WHEN instr(blood_pressure, '/') > 0
        AND regexp_matches(regexp_replace(substr(blood_pressure, instr(blood_pressure, '/') + 1), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(substr(blood_pressure, instr(blood_pressure, '/') + 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS diastolic_bp
FROM admissions
"""


def destination_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's discharge destination numbered by falling frequency."""
    df = ops.index_by_frequency(_admissions(spark, tables_dir), "discharge_destination", "destination_encoded")
    return df.select("admission_id", "discharge_destination", "destination_encoded")


DESTINATION_INDEX_SQL = """
WITH counts AS (
  SELECT discharge_destination, count(*) AS n FROM admissions
  WHERE discharge_destination IS NOT NULL GROUP BY 1),
labels AS (
  SELECT discharge_destination,
         CAST(row_number() OVER (ORDER BY n DESC, discharge_destination ASC) - 1 AS DOUBLE) AS destination_encoded
  FROM counts)
SELECT a.admission_id, a.discharge_destination, l.destination_encoded
FROM admissions a LEFT JOIN labels l ON a.discharge_destination = l.discharge_destination
"""


def readmission_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based 30-day readmission risk of every line."""
    return ops.with_readmission_risk(_admissions(spark, tables_dir)).select("admission_id", "readmission_risk")


READMISSION_RISK_SQL = """
SELECT admission_id,
  least(0.10::DOUBLE
    + CASE WHEN age > 65 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN bmi > 30 THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN cholesterol > 240 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN diabetes = 'Yes' THEN 0.20::DOUBLE ELSE 0.0::DOUBLE END
    + CASE WHEN hypertension = 'Yes' THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END, 0.80::DOUBLE) AS readmission_risk
FROM admissions
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count, column count and column names of the admissions table."""
    return ops.table_shape(_admissions(spark, tables_dir))


TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM admissions)::BIGINT AS row_count,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'admissions')::INTEGER AS column_count,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = 'admissions') AS column_names
"""


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count / mean / stddev / min / max of age, cholesterol, BMI and stay."""
    return ops.numeric_profile(_admissions(spark, tables_dir))


NUMERIC_PROFILE_SQL = """
WITH s AS (SELECT
  count(age)::DOUBLE c1, avg(age)::DOUBLE m1, stddev_samp(age)::DOUBLE s1, min(age)::DOUBLE n1, max(age)::DOUBLE x1,
  count(cholesterol)::DOUBLE c2, avg(cholesterol)::DOUBLE m2, stddev_samp(cholesterol)::DOUBLE s2, min(cholesterol)::DOUBLE n2, max(cholesterol)::DOUBLE x2,
  count(bmi)::DOUBLE c3, avg(bmi)::DOUBLE m3, stddev_samp(bmi)::DOUBLE s3, min(bmi)::DOUBLE n3, max(bmi)::DOUBLE x3,
  count(length_of_stay)::DOUBLE c4, avg(length_of_stay)::DOUBLE m4, stddev_samp(length_of_stay)::DOUBLE s4, min(length_of_stay)::DOUBLE n4, max(length_of_stay)::DOUBLE x4
  FROM admissions)
SELECT 'count' AS summary, c1 AS age, c2 AS cholesterol, c3 AS bmi, c4 AS length_of_stay FROM s
UNION ALL SELECT 'mean', m1, m2, m3, m4 FROM s
UNION ALL SELECT 'stddev', s1, s2, s3, s4 FROM s
UNION ALL SELECT 'min', n1, n2, n3, n4 FROM s
UNION ALL SELECT 'max', x1, x2, x3, x4 FROM s
"""


def readmission_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and mean age, stay and medications per readmission label."""
    return ops.readmission_stats(_admissions(spark, tables_dir))


READMISSION_STATS_SQL = """
SELECT readmitted_30_days, count(*)::BIGINT AS patient_count, avg(age)::DOUBLE AS avg_age,
       avg(length_of_stay)::DOUBLE AS avg_los, avg(medication_count)::DOUBLE AS avg_medications
FROM admissions GROUP BY readmitted_30_days
"""


def age_readmission_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per age group and readmission label."""
    return ops.age_readmission_counts(_admissions(spark, tables_dir))


AGE_READMISSION_COUNTS_SQL = """
SELECT CASE WHEN age < 30 THEN 'young' WHEN age < 60 THEN 'middle' ELSE 'senior' END AS age_group,
       readmitted_30_days, count(*)::BIGINT AS count
FROM admissions GROUP BY 1, 2
"""


def chronic_condition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and mean stay per diabetes, hypertension and readmission values."""
    return ops.chronic_condition_stats(_admissions(spark, tables_dir))


CHRONIC_CONDITION_STATS_SQL = """
SELECT diabetes, hypertension, readmitted_30_days, count(*)::BIGINT AS patient_count,
       avg(length_of_stay)::DOUBLE AS avg_los
FROM admissions GROUP BY 1, 2, 3
"""


def readmission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines readmitted within 30 days."""
    return ops.readmission_rate(_admissions(spark, tables_dir))


READMISSION_RATE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE readmitted_30_days = 'Yes'))::DOUBLE / count(*) END AS readmission_rate,
       count(*)::BIGINT AS total_patients
FROM admissions
"""


def hospital_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bed costs of all stays and readmitted stays, and the avoidable share."""
    return ops.hospital_costs(_admissions(spark, tables_dir))


HOSPITAL_COSTS_SQL = """
SELECT 1500.0::DOUBLE * coalesce(sum(length_of_stay), 0) AS total_cost,
       1500.0::DOUBLE * coalesce(sum(CASE WHEN readmitted_30_days = 'Yes' THEN length_of_stay END), 0) AS readmission_cost,
       0.3::DOUBLE * (1500.0::DOUBLE * coalesce(sum(CASE WHEN readmitted_30_days = 'Yes' THEN length_of_stay END), 0)) AS cost_savings_potential
FROM admissions
"""


def readmission_by_hospital_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission rate and bed costs per hospital and admission month."""
    return ops.readmission_by_hospital_month(_admissions(spark, tables_dir))


READMISSION_BY_HOSPITAL_MONTH_SQL = """
SELECT hospital_code, date_trunc('month', admission_date)::DATE AS admission_month,
       count(*)::BIGINT AS admissions,
       (count(*) FILTER (WHERE readmitted_30_days = 'Yes'))::BIGINT AS readmitted,
       (count(*) FILTER (WHERE readmitted_30_days = 'Yes'))::DOUBLE / count(*) AS readmission_rate,
       1500.0::DOUBLE * coalesce(sum(length_of_stay), 0) AS total_cost,
       1500.0::DOUBLE * coalesce(sum(CASE WHEN readmitted_30_days = 'Yes' THEN length_of_stay END), 0) AS readmission_cost
FROM admissions GROUP BY 1, 2
"""


def means_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of stay, BMI, cholesterol and systolic pressure, with defaults."""
    return ops.means_with_defaults(_admissions(spark, tables_dir))


SYSTOLIC_SQL = r"""CASE WHEN instr(blood_pressure, '/') > 0
        AND regexp_matches(regexp_replace(split_part(blood_pressure, '/', 1), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(split_part(blood_pressure, '/', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END"""

MEANS_WITH_DEFAULTS_SQL = f"""
SELECT coalesce(nullif(avg(length_of_stay)::DOUBLE, 0), 7.0) AS avg_length_of_stay,
       coalesce(nullif(avg(bmi)::DOUBLE, 0), 25.0) AS avg_bmi,
       coalesce(nullif(avg(cholesterol)::DOUBLE, 0), 200.0) AS avg_cholesterol,
       coalesce(nullif(avg({SYSTOLIC_SQL})::DOUBLE, 0), 120.0) AS avg_systolic_bp
FROM admissions
"""


def head_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1,000 lines in admission_id order."""
    return ops.head_sample(_admissions(spark, tables_dir), 1000)


HEAD_SAMPLE_SQL = "SELECT * FROM admissions ORDER BY admission_id LIMIT 1000"


def patient_readmission_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each stay's discharge to the patient's next admission, and whether
    it is a 30-day readmission, derived from the stays themselves."""
    return ops.readmission_intervals(_admissions(spark, tables_dir)).drop("hospital_code")


def readmission_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hospital and month, how often the stored 30-day label agrees with the
    readmission derived from the stays."""
    return ops.readmission_label_agreement(ops.readmission_intervals(_admissions(spark, tables_dir)))


PATIENT_READMISSION_INTERVALS_SQL = """
WITH s AS (SELECT DISTINCT admission_id, patient_id, admission_date, discharge_date, readmitted_30_days FROM admissions),
n AS (SELECT *,
        lead(admission_id) OVER w AS next_admission_id, lead(admission_date) OVER w AS next_admission_date
      FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date ASC NULLS FIRST, admission_id))
SELECT admission_id, patient_id, admission_date, discharge_date, next_admission_id, next_admission_date,
       (next_admission_date - discharge_date)::INTEGER AS days_to_next_admission,
       coalesce((next_admission_date - discharge_date) BETWEEN 0 AND 30, false) AS readmitted_within_30_days,
       readmitted_30_days
FROM n
"""

READMISSION_LABEL_AGREEMENT_SQL = """
WITH s AS (SELECT DISTINCT admission_id, patient_id, hospital_code, admission_date, discharge_date, readmitted_30_days
           FROM admissions),
n AS (SELECT *, lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date ASC NULLS FIRST, admission_id) AS nxt
      FROM s),
f AS (SELECT hospital_code, date_trunc('month', admission_date)::DATE AS admission_month,
             coalesce(readmitted_30_days = 'Yes', false) AS label,
             coalesce((nxt - discharge_date) BETWEEN 0 AND 30, false) AS derived FROM n)
SELECT hospital_code, admission_month, count(*)::BIGINT AS stays,
       (count(*) FILTER (WHERE label))::BIGINT AS labelled, (count(*) FILTER (WHERE derived))::BIGINT AS derived,
       (count(*) FILTER (WHERE label AND derived))::BIGINT AS both,
       100.0 * count(*) FILTER (WHERE label = derived) / count(*) AS agreement_pct
FROM f GROUP BY 1, 2
"""


def destination_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission rate, mean stay and bed cost per discharge destination, with the stored
    spellings of a destination joined under its canonical name."""
    return ops.destination_outcomes(_admissions(spark, tables_dir))


DESTINATION_OUTCOMES_SQL = r"""
WITH d AS (SELECT *, CASE WHEN discharge_destination IS NULL THEN NULL
    ELSE CASE lower(regexp_replace(trim(discharge_destination), '[\s_]+', '_', 'g'))
      WHEN 'home' THEN 'Home' WHEN 'nursing_facility' THEN 'Nursing_Facility' WHEN 'rehab' THEN 'Rehab'
      WHEN 'hospice' THEN 'Hospice' ELSE 'other' END END AS destination FROM admissions)
SELECT destination, count(*)::BIGINT AS stays, (count(*) FILTER (WHERE readmitted_30_days = 'Yes'))::BIGINT AS readmitted,
       (count(*) FILTER (WHERE readmitted_30_days = 'Yes'))::DOUBLE / count(*) AS readmission_rate,
       avg(length_of_stay)::DOUBLE AS avg_los, 1500.0::DOUBLE * coalesce(sum(length_of_stay), 0) AS total_cost
FROM d GROUP BY destination
"""


def readmitted_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines marked as readmitted within 30 days, for case review."""
    return ops.readmitted_only(_admissions(spark, tables_dir))


READMITTED_ADMISSIONS_SQL = "SELECT * FROM admissions WHERE readmitted_30_days = 'Yes'"


def patient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays and distinct patients per hospital and month, hospital, month and in total."""
    return summaries.patient_counts(summaries.monthly_patients(_admissions(spark, tables_dir)))


EXACT_PATIENT_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT ON (admission_id) *, date_trunc('month', admission_date)::DATE AS admission_month FROM admissions)
SELECT CASE grouping(hospital_code, admission_month) WHEN 0 THEN 'hospital_month' WHEN 1 THEN 'hospital' WHEN 2 THEN 'month' ELSE 'total' END AS level,
       hospital_code, admission_month, count(*)::BIGINT AS stays, count(DISTINCT patient_id)::BIGINT AS patients,
       (count(DISTINCT patient_id) FILTER (WHERE readmitted_30_days = 'Yes'))::BIGINT AS readmitted_patients
FROM s GROUP BY CUBE (hospital_code, admission_month)
"""


def bed_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beds in use, admissions and discharges per hospital and day."""
    return occupancy.bed_occupancy(_admissions(spark, tables_dir))


BED_OCCUPANCY_SQL = """
WITH s AS (SELECT DISTINCT ON (admission_id) hospital_code, admission_date AS d0,
             coalesce(discharge_date, admission_date + length_of_stay) AS d1 FROM admissions),
ok AS (SELECT * FROM s WHERE d0 <= d1),
d AS (SELECT hospital_code, unnest(generate_series(d0::TIMESTAMP, d1::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day, d0, d1 FROM ok)
SELECT hospital_code, day, (count(*) FILTER (WHERE day < d1))::BIGINT AS occupied_beds,
  (count(*) FILTER (WHERE day = d0))::BIGINT AS admissions, (count(*) FILTER (WHERE day = d1))::BIGINT AS discharges
FROM d GROUP BY ALL
"""
