"""Roll-ups of requirement verdicts."""

from carelens.operators import checks

SCHEMA = "scope string, requirement string, passed boolean"


def test_rollup_keeps_odd_scopes_and_verdicts_without_a_value(spark):
    verdicts = [("api", "p95", False), ("api", "availability", False), ("all", "p95", True), (None, "p95", True), ("web", "p95", None)]
    got = [tuple(r) for r in checks.requirements_rollup(spark.createDataFrame(verdicts, SCHEMA)).collect()]
    assert sorted(got, key=repr) == sorted([
        ("api", False, 0, 2, "availability, p95"), ("all", True, 1, 0, ""), (None, True, 1, 0, ""), ("web", None, 0, 0, ""),
        ("all", False, 2, 2, "availability, p95")], key=repr)


def test_rollup_of_no_verdicts_has_the_overall_row(spark):
    got = checks.requirements_rollup(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("all", None, 0, 0, "")]
