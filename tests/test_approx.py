"""Approximate reports against exact answers, within their stated error bounds."""

import bisect

from petrolens.plans import energy_reports, price_reports, quality_reports
from petrolens.plans.cleaning import ENERGY_METRICS_SQL, PETROLEUM_PRICES_SQL
from tests.helpers import duckdb_over


def _rank_ok(value, ordered, q, n):
    lo, hi = bisect.bisect_left(ordered, value), bisect.bisect_right(ordered, value) - 1
    target = q * n
    slack = max(1.0, 0.01 * n)
    return any(abs(r - target) <= slack + 1 for r in range(lo, hi + 1)) or lo <= target <= hi + 1


def test_distinct_series_within_five_percent(spark, sf_mid):
    got = {r["month"].isoformat(): (r["n_series"], r["n_rows"]) for r in
           price_reports.price_approx_distinct_series(spark, sf_mid).collect()}
    exact = duckdb_over(sf_mid).sql(f"""
        WITH p AS ({PETROLEUM_PRICES_SQL})
        SELECT CAST(date_trunc('month', date) AS DATE)::VARCHAR, count(DISTINCT series), count(*)
        FROM p GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    close = sum(abs(got[m][0] - s) <= 0.05 * s for m, s, _ in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[m][1] == n for m, _, n in exact)


def test_price_quartiles_within_rank_error(spark, sf_mid):
    rows = duckdb_over(sf_mid).sql(f"""
        WITH p AS ({PETROLEUM_PRICES_SQL})
        SELECT product_name, CAST(date_trunc('month', date) AS DATE)::VARCHAR AS m,
               list_sort(list(price_usd_per_unit)) FROM p GROUP BY 1, 2""").fetchall()
    exact = {(p, m): v for p, m, v in rows}
    for r in price_reports.price_approx_median_monthly(spark, sf_mid).collect():
        values = exact[(r["product_name"], r["month"].isoformat())]
        assert r["n_rows"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(r[col], values, q, len(values)), (r, q)


def test_energy_percentiles_within_rank_error(spark, sf_mid):
    rows = duckdb_over(sf_mid).sql(f"""
        WITH e AS ({ENERGY_METRICS_SQL}),
        t AS (SELECT year, country, sum(primary_energy_consumption) AS t FROM e
              WHERE iso_code IS NOT NULL GROUP BY year, country)
        SELECT year, list_sort(list(t)) FROM t GROUP BY year""").fetchall()
    exact = dict(rows)
    for r in energy_reports.energy_approx_percentiles(spark, sf_mid).collect():
        values = exact[r["year"]]
        assert r["n_countries"] == len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(r[col], values, q, len(values)), (r, q)


def test_top_areas_meet_the_bounds(spark, sf_mid):
    exact = dict(duckdb_over(sf_mid).sql(
        "SELECT duoarea, count(*) FROM price_records GROUP BY duoarea").fetchall())
    total = sum(exact.values())
    got = {r["duoarea"]: r["n_records"] for r in quality_reports.price_top_areas_approx(spark, sf_mid).collect()}
    assert len(got) == min(20, len(exact))
    assert all(exact[a] <= n <= exact[a] + 0.001 * total for a, n in got.items())
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert all(a in got for a, n in exact.items() if n > kth + 0.001 * total)
