import math

import pytest

from loomline.plans import analytics, analytics_sql
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (analytics.worker_efficiency_daily, analytics_sql.WORKER_EFFICIENCY_DAILY_SQL),
    (analytics.department_daily_summary, analytics_sql.DEPARTMENT_DAILY_SUMMARY_SQL),
    (analytics.anomalous_operations, analytics_sql.ANOMALOUS_OPERATIONS_SQL),
    (analytics.weekly_department_activity, analytics_sql.WEEKLY_DEPARTMENT_ACTIVITY_SQL),
    (analytics.off_standard_share_by_department, analytics_sql.OFF_STANDARD_SHARE_BY_DEPARTMENT_SQL),
    (analytics.reason_code_pareto, analytics_sql.REASON_CODE_PARETO_SQL),
    (analytics.worker_day_gaps, analytics_sql.WORKER_DAY_GAPS_SQL),
    (analytics.pieces_by_product_day, analytics_sql.PIECES_BY_PRODUCT_DAY_SQL),
    (analytics.garment_route, analytics_sql.GARMENT_ROUTE_SQL),
    (analytics.operation_duration_stats, analytics_sql.OPERATION_DURATION_STATS_SQL),
    (analytics.break_minutes_by_type, analytics_sql.BREAK_MINUTES_BY_TYPE_SQL),
    (analytics.workstation_utilization, analytics_sql.WORKSTATION_UTILIZATION_SQL),
    (analytics.shift_reconstruction, analytics_sql.SHIFT_RECONSTRUCTION_SQL),
    (analytics.stale_running_operations, analytics_sql.STALE_RUNNING_OPERATIONS_SQL),
    (analytics.monthly_time_by_reason, analytics_sql.MONTHLY_TIME_BY_REASON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_pieces_within_bounds(spark, folder):
    from tests.conftest import data_root

    path = f"{data_root()}/{folder}"
    _, exact = duckdb_rows(analytics_sql.EXACT_DISTINCT_PIECES_BY_DAY_SQL, path)
    truth = {day: (rows, pieces) for day, rows, pieces in exact}
    got = {r.day: (r.n_rows, r.approx_pieces) for r in analytics.approx_distinct_pieces_by_day(spark, path).collect()}
    assert set(got) == set(truth)
    for day, (rows, pieces) in truth.items():
        assert got[day][0] == rows
        if pieces < 100:
            assert got[day][1] == pieces, day
        else:
            assert abs(got[day][1] - pieces) <= 0.05 * pieces, day


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    sql = """
    WITH c AS (SELECT * FROM ({sql})) SELECT codicereparto_code, list(actualtime_qty / 60 ORDER BY actualtime_qty)
    FROM c WHERE status_type = 'COMPLETED' AND actualtime_qty IS NOT NULL GROUP BY codicereparto_code
    """
    from loomline.plans.loads_sql import LOAD_WORK_LOG_SQL

    _, groups = duckdb_rows(sql.format(sql=LOAD_WORK_LOG_SQL), sf001)
    values = {k: v for k, v in groups}
    for r in analytics.approx_duration_quantiles(spark, sf001).collect():
        v = values[r.codicereparto_code]
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in v if x < est)
            hi = sum(1 for x in v if x <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products_thresholds(spark, sf001):
    from loomline.plans.loads_sql import LOAD_WORK_LOG_ROW_SQL

    _, counts = duckdb_rows(
        f"SELECT productcode_code, COUNT(*) FROM ({LOAD_WORK_LOG_ROW_SQL}) WHERE productcode_code IS NOT NULL GROUP BY 1",
        sf001,
    )
    total = sum(c for _, c in counts)
    exact = dict(counts)
    got = {r.productcode_code: r.approx_rows for r in analytics.approx_top_products(spark, sf001).collect()}
    assert len(got) <= 20
    for product, n in exact.items():
        if n >= 0.02 * total:
            assert product in got
        if n < 0.01 * total:
            assert product not in got
    for product, n in got.items():
        assert abs(n - exact[product]) <= 0.005 * total
    assert not math.isnan(total)
