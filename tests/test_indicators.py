import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickloom.operators import indicators as I
from tickloom.operators import trends as T
from tickloom.plans import indicator_jobs as J

SQL_CASES = [
    (J.ema, J.EMA_SQL, ["symbol", "open_time"]),
    (J.crossover_signal, J.CROSSOVER_SIGNAL_SQL, ["symbol", "open_time"]),
    (J.rolling_zscore, J.ROLLING_ZSCORE_SQL, ["symbol", "open_time"]),
    (J.returns, J.RETURNS_SQL, ["symbol", "open_time"]),
    (J.drawdown, J.DRAWDOWN_SQL, ["symbol", "open_time"]),
    (J.forward_extremes, J.FORWARD_EXTREMES_SQL, ["symbol", "open_time"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indicator_matches_sql(spark, data_root, scale, job, sql, key):
    import os
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), sql, d, key, rel=1e-9, abs_=1e-9)


def _bars(spark, closes, opens=None):
    opens = opens or closes
    rows = [("AAA", i * 60000, float(o), float(c)) for i, (o, c) in enumerate(zip(opens, closes))]
    return spark.createDataFrame(rows, "symbol string, open_time long, open double, close double")


def test_ema_worked_case(spark):
    out = I.ema_pair(_bars(spark, [10, 11, 13, 12]), "symbol", 3, 3).orderBy("open_time").collect()
    assert [r.ema_fast for r in out] == [10, 10.5, 11.75, 11.875]


def test_zscore_worked_case(spark):
    out = I.rolling_zscore(_bars(spark, [1, 2, 3, 3, 3]), "symbol", 3).orderBy("open_time").collect()
    z = [r.z for r in out]
    assert z[0] is None and z[1] is None and z[4] is None
    assert z[2] == pytest.approx(1.0) and z[3] == pytest.approx(0.577350, abs=1e-6)


def test_streaks_worked_case(spark):
    pairs = [(100, 100), (100, 102), (102, 102), (102, 105), (105, 103), (103, 101), (101, 104)]
    b = _bars(spark, [c for _, c in pairs], [o for o, _ in pairs])
    out = T.candle_streaks(b).orderBy("streak_no").collect()
    assert [r.n_bars for r in out] == [3, 2, 1]
    assert [round(r.move, 6) for r in out] == [0.05, 0.038095, 0.029703]
    assert [r.direction for r in out] == [1, -1, 1]


def test_streaks_all_doji(spark):
    b = _bars(spark, [5, 6, 7], [5, 6, 7])
    out = T.candle_streaks(b).collect()
    assert [(r.direction, r.n_bars, r.move) for r in out] == [(0, 3, 0.0)]


def test_trends_worked_case(spark):
    b = _bars(spark, [100, 101, 103, 102, 100, 99, 101, 104])
    out = T.exhaustion_trends(b, "symbol", 2, 0.002).orderBy("trend_no").collect()
    got = [(r.direction, r.start_idx, r.end_idx, round(r.move_pct, 6)) for r in out]
    assert got == [(1, 0, 2, 0.03), (-1, 3, 5, 0.029412), (1, 6, 7, 0.029703)]


def brute_trends(closes, horizon, threshold):
    """Direct two-state segmentation, row by row."""
    n = len(closes)
    if n < 2:
        return []
    first = next((1 if b > a else -1 for a, b in zip(closes, closes[1:]) if b != a), None)
    if first is None:
        return []
    out, d, start = [], first, 0
    for i in range(n):
        nxt = closes[i + 1:i + 1 + horizon]
        up = bool(nxt) and max(nxt) > closes[i] * (1 + threshold)
        down = bool(nxt) and min(nxt) < closes[i] * (1 - threshold)
        cont = up if d == 1 else down
        if i == n - 1:
            out.append((d, start, i))
        elif not cont:
            out.append((d, start, i))
            d, start = -d, i + 1
            if start == n - 1:
                break
    return out


def test_trends_match_brute_force(spark, sf001):
    from tickloom.sources.tables import read_klines
    k = I.kline_bars(read_klines(spark, sf001)).orderBy("symbol", "open_time").collect()
    by = {}
    for r in k:
        by.setdefault(r.symbol, []).append(r.close)
    got = T.exhaustion_trends(I.kline_bars(read_klines(spark, sf001))).collect()
    for sym, closes in by.items():
        want = brute_trends(closes, 20, 0.002)
        mine = sorted((r.direction, r.start_idx, r.end_idx) for r in got if r.symbol == sym)
        assert mine == sorted(want)


def test_random_trends_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    series = {}
    for s in range(30):
        n = rnd.randint(0, 40)
        closes = [100.0]
        for _ in range(n - 1):
            closes.append(closes[-1] * (1 + rnd.choice([-0.004, -0.001, 0, 0.001, 0.004])))
        closes = closes[:n]
        series[f"S{s}"] = closes
        rows += [(f"S{s}", i * 60000, c, c) for i, c in enumerate(closes)]
    b = spark.createDataFrame(rows, "symbol string, open_time long, open double, close double")
    got = T.exhaustion_trends(b, "symbol", 3, 0.002).collect()
    for sym, closes in series.items():
        want = sorted(brute_trends(closes, 3, 0.002))
        mine = sorted((r.direction, r.start_idx, r.end_idx) for r in got if r.symbol == sym)
        assert mine == want, sym


def test_histogram_counts_all_moves(spark, sf001):
    streaks = J.candle_streaks(spark, sf001)
    hist = T.move_histogram(streaks).collect()
    n_pos = streaks.where("move > 0").count()
    assert sum(r["count"] for r in hist) == n_pos
    assert len(hist) == 100


def test_moments_population_formulas(spark):
    moves = [0.01, 0.02, 0.04, 0.0, 0.03]
    df = spark.createDataFrame([("AAA", m) for m in moves], "symbol string, move double")
    r = T.move_moments(df, ["symbol"]).collect()[0]
    xs = [math.log(m) for m in moves if m > 0]
    n = len(xs)
    mu = sum(xs) / n
    m2 = sum((x - mu) ** 2 for x in xs) / n
    m3 = sum((x - mu) ** 3 for x in xs) / n
    m4 = sum((x - mu) ** 4 for x in xs) / n
    assert r.n_moves == 4
    assert r.mean_log == pytest.approx(mu)
    assert r.sd_log == pytest.approx(math.sqrt(m2))
    assert r.skew_log == pytest.approx(m3 / m2 ** 1.5)
    assert r.kurt_log == pytest.approx(m4 / m2 ** 2 - 3)
    assert r.max_move == 0.04


def test_recurrences_equal_plain_loops(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for symbol in ("A", "B", "C"):
        x = fast = slow = None
        for t in range(4000):
            # long stretches without a move, where both averages come close to each other
            x = 100.0 if x is None else x + (rng.choice([-0.5, 0.5]) if rng.random() < (0.3 if t % 900 < 500 else 0.01) else 0)
            fast = x if fast is None else fast + 2 / 26 * (x - fast)
            slow = x if slow is None else slow + 2 / 101 * (x - slow)
            rows.append((symbol, t, x))
            want[symbol, t] = fast, slow
    rows += [("D", t, 0.1) for t in range(50)]
    want |= {("D", t): (0.1, 0.1) for t in range(50)}
    got = I.crossover_signal(I.ema_pair(spark.createDataFrame(rows, "symbol string, open_time long, close double"))).collect()
    assert len(got) == len(want)
    for r in got:
        fast, slow = want[r.symbol, r.open_time]
        assert abs(r.ema_fast - fast) < 1e-9 and abs(r.ema_slow - slow) < 1e-9
        assert r.signal == (fast > slow) - (fast < slow) or abs(fast - slow) < 1e-12


def test_windows_of_any_length_and_large_prices(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for run, window in enumerate([1, 2, 7, 50, 333, 0, None]):
        x, closes = 1e8, []
        for t in range(400):
            x += 0 if 100 < t < 170 else rng.gauss(0, 0.5)
            closes.append(x)
            rows.append((run, t, x, window))
            last = closes[-window:] if window and len(closes) >= window else None
            want[run, t] = last and (statistics.fmean(last), statistics.stdev(last) if window > 1 else None)
    bars = spark.createDataFrame(rows, "run_id long, open_time long, close double, z_window int")
    for r in I.with_zscore(bars, "run_id", F.col("z_window")).collect():
        mean, sd = want[r.run_id, r.open_time] or (None, None)
        assert (r.mean is None, r.sd is None) == (mean is None, sd is None), (r, mean, sd)
        assert mean is None or r.mean == pytest.approx(mean, rel=1e-12)
        assert sd is None or r.sd == pytest.approx(sd, rel=1e-9, abs=1e-9)
        assert r.z == (pytest.approx((r.close - mean) / sd, rel=1e-5, abs=1e-6) if sd else None)
    alone = I.rolling_zscore(bars.where("run_id = 2"), "run_id", 7).collect()
    assert [r.sd for r in sorted(alone, key=lambda r: r.open_time)][:6] == [None] * 6
    assert all(r.sd == pytest.approx(want[2, r.open_time][1], rel=1e-9, abs=1e-9) for r in alone if r.open_time > 5)


def _correlation(pairs):
    """Pearson's correlation, None if there is none."""
    try:
        return statistics.correlation(*zip(*pairs))
    except (statistics.StatisticsError, TypeError):
        return None


def test_trend_statistics_against_plain_formulas(spark, sf001):
    trends = {}
    for r in J.exhaustion_trends(spark, sf001).orderBy("symbol", "trend_no").collect():
        trends.setdefault(r.symbol, []).append(r)
    assert max(map(len, trends.values())) > 2
    together = {r.symbol: r for r in J.trend_autocorrelation(spark, sf001).collect()}
    following = {r.symbol: r for r in J.trend_transitions(spark, sf001).collect()}
    assert set(together) == set(following) == set(trends)
    for symbol, rows in trends.items():
        pairs = list(zip(rows, rows[1:]))
        sizes = _correlation([[math.log(x.abs_move_pct + 1e-12) for x in pair] for pair in pairs])
        moves = _correlation([[x.move_pct for x in pair] for pair in pairs])
        assert together[symbol].n_pairs == len(pairs)
        for got, want in ((together[symbol].corr_log_abs, sizes), (together[symbol].corr_move, moves)):
            assert got == (want if want is None else pytest.approx(want, abs=1e-6))
        after = [b.abs_move_pct for a, b in pairs if a.direction != b.direction]
        assert following[symbol].next_same is None  # directions alternate
        assert following[symbol].next_flip == (pytest.approx(statistics.mean(after)) if after else None)


def test_moves_are_counted_in_order_of_size(spark, sf001):
    want = {}
    for r in J.candle_streaks(spark, sf001).where("move <> 0").collect():
        want.setdefault((r.symbol, "streak"), []).append(r.move)
    for r in J.exhaustion_trends(spark, sf001).collect():
        want.setdefault((r.symbol, "trend"), []).append(r.abs_move_pct)
    got = {}
    for r in J.move_cumulative_counts(spark, sf001).orderBy("symbol", "source", "n").collect():
        got.setdefault((r.symbol, r.source), []).append((r.n, r.move))
    assert got == {key: list(enumerate(sorted(moves), 1)) for key, moves in want.items()} != {}
