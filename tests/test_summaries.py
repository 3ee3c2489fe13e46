"""Figures from stored sketches against the exact ones."""

import bisect
import random

from carelens.operators import summaries
from carelens.plans import admissions_reports, service_reports
from tests.helpers import assert_same_rows, duck, rows


def test_percentiles_of_periods_are_within_one_percent_of_the_rank(spark, sf01, data_dir):
    for folder in (sf01, f"{data_dir}/odd"):
        found = service_reports.latency_history(spark, folder)
        _, counts = duck(service_reports.LATENCY_HISTORY_COUNTS_SQL, folder)
        assert_same_rows(rows(found.select("service", "period", "period_start", "measured", "max_latency_ms")), counts)
        _, latencies = duck("""SELECT service, period, date_trunc(period, moment)::DATE, list(latency_ms ORDER BY latency_ms) FROM (
            SELECT service, unnest(['week', 'month']) AS period, event_time AT TIME ZONE 'UTC' AS moment, latency_ms FROM (SELECT DISTINCT * FROM requests)
            WHERE latency_ms IS NOT NULL AND NOT isnan(latency_ms)) GROUP BY 1, 2, 3""", folder)
        exact = {r[:3]: list(r[3]) for r in latencies}
        for r in found.collect():
            values = exact[r.service, r.period, r.period_start]
            for name, p in summaries.PERCENTILES.items():
                rank, allowed = -(-len(values) * int(p * 100) // 100), len(values) / 100 + 1
                assert r[name] in values
                assert bisect.bisect_left(values, r[name]) + 1 - allowed <= rank <= bisect.bisect_right(values, r[name]) + allowed


def test_distinct_patients_are_close_to_the_exact_number(spark, sf01, data_dir):
    for folder in (sf01, f"{data_dir}/odd"):
        found, (names, exact) = admissions_reports.patient_counts(spark, folder), duck(admissions_reports.EXACT_PATIENT_COUNTS_SQL, folder)
        assert found.columns == names
        assert_same_rows([r[:4] for r in rows(found)], [r[:4] for r in exact])
        expected = {r[:3]: r[4:] for r in exact}
        for r in rows(found):
            assert all(abs(a - b) <= max(1, b / 20) for a, b in zip(r[4:], expected[r[:3]]))


def test_patients_of_many_groups_count_once_in_the_total(spark):
    # Made-up stays of 20,000 patients in four hospitals and NULL ones.
    draw = random.Random(6)
    stays = [(k, draw.randrange(20_000), draw.choice(["H1", "H2", "H3", "H4", None]), None, draw.choice(["Yes", "yes", None])) for k in range(60_000)]
    table = spark.createDataFrame(stays, "admission_id long, patient_id long, hospital_code string, admission_date date, readmitted_30_days string")
    total = summaries.patient_counts(summaries.monthly_patients(table.union(table.limit(100)))).where("level = 'total'").first()
    exact = len({s[1] for s in stays}), len({s[1] for s in stays if s[4] == "Yes"})
    assert total.stays == 60_000
    assert abs(total.patients - exact[0]) < exact[0] / 20 and abs(total.readmitted_patients - exact[1]) < exact[1] / 20
