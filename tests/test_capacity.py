from fleetlake.operators.capacity import app_capacity


def test_tiny_and_huge_times_stay_apart(spark):
    rows = [("a", "short", "10", "0.0000000000004"), ("a", "short", "10", "0.0000000000004"),
            ("b", "long", "1" * 19, "9" * 19), ("b", "long", "1" * 19, "9" * 19), ("b", "long", "5", "1" * 26)]
    got = {r.app: r for r in app_capacity(
        spark.createDataFrame(rows, "tenant_id string, app string, end_timestamp string, duration string")).collect()}
    assert (got["short"].invocations, got["short"].peak_running) == (2, 2)
    assert abs(got["short"].busy_s - 8e-13) < 1e-20
    assert (got["long"].invocations, got["long"].peak_running) == (2, 2)
    assert got["long"].busy_s == 2e19
