"""Fixed schemas of the admissions export and the three patient feed topics."""

from pyspark.sql import types as T

ADMISSIONS = T.StructType([
    T.StructField("admission_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("hospital_code", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("blood_pressure", T.StringType()),
    T.StructField("cholesterol", T.IntegerType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("diabetes", T.StringType()),
    T.StructField("hypertension", T.StringType()),
    T.StructField("medication_count", T.IntegerType()),
    T.StructField("length_of_stay", T.IntegerType()),
    T.StructField("discharge_destination", T.StringType()),
    T.StructField("readmitted_30_days", T.StringType()),
    T.StructField("admission_date", T.DateType()),
    T.StructField("discharge_date", T.DateType()),
])

# Message fields per topic, in output order, as (field, kind). Kinds: "int"
# (integral JSON number), "double" (any JSON number), "string" (JSON string),
# "datetime" (ISO-8601 date-time text without zone, read as UTC).
# patient_id and timestamp come first in every topic.
FEED_FIELDS = {
    "hospital_admissions": [
        ("patient_id", "long"), ("timestamp", "datetime"),
        ("age", "int"), ("gender", "string"), ("blood_pressure", "string"),
        ("cholesterol", "int"), ("bmi", "double"), ("diabetes", "string"),
        ("hypertension", "string"), ("medication_count", "int"),
        ("admission_date", "datetime"), ("discharge_date", "datetime"),
        ("length_of_stay", "int"), ("discharge_destination", "string"),
        ("readmitted_30_days", "string"),
    ],
    "patient_vitals": [
        ("patient_id", "long"), ("timestamp", "datetime"),
        ("heart_rate", "int"), ("respiratory_rate", "int"), ("temperature", "double"),
        ("spo2", "int"), ("blood_glucose", "int"),
    ],
    "lab_results": [
        ("patient_id", "long"), ("timestamp", "datetime"),
        ("wbc", "double"), ("rbc", "double"), ("hemoglobin", "double"),
        ("hematocrit", "double"), ("platelets", "int"), ("sodium", "int"),
        ("potassium", "double"), ("creatinine", "double"),
    ],
}

ADMISSIONS_TOPIC = "hospital_admissions"
VITALS_TOPIC = "patient_vitals"
LABS_TOPIC = "lab_results"
