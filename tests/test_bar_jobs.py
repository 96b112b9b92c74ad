import pytest

from tests.compare import assert_same
from tickloom.plans import bar_jobs as J

CASES = [
    (J.candles_1m, J.CANDLES_1M_SQL, ["symbol", "minute_ts"]),
    (J.cvd_candles_1m, J.CVD_CANDLES_1M_SQL, ["symbol", "minute_ts"]),
    (J.running_cvd, J.RUNNING_CVD_SQL, ["symbol", "trade_id"]),
    (J.signed_delta, J.SIGNED_DELTA_SQL, ["symbol", "trade_id"]),
    (J.resample_candles, J.RESAMPLE_CANDLES_SQL, ["symbol", "minute_ts"]),
    (J.resample_cvd, J.RESAMPLE_CVD_SQL, ["symbol", "minute_ts"]),
    (J.volume_profile, J.VOLUME_PROFILE_SQL, ["symbol", "price"]),
    (J.trade_coverage, J.TRADE_COVERAGE_SQL, ["symbol"]),
    (J.cvd_state, J.CVD_STATE_SQL, ["symbol"]),
    (J.align_price_cvd, J.ALIGN_PRICE_CVD_SQL, ["symbol", "minute_ts"]),
    (J.chart_bars, J.CHART_BARS_SQL, ["symbol", "time"]),
    (J.scan_trades, J.SCAN_TRADES_SQL, ["trade_id"]),
    (J.scan_bars, J.SCAN_BARS_SQL, ["minute_ts"]),
    (J.history_page, J.HISTORY_PAGE_SQL, ["minute_ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_bar_job_matches_sql(spark, sf001, job, sql, key):
    n = assert_same(job(spark, sf001), sql, sf001, key, rel=1e-9, abs_=1e-6)
    assert n > 0
