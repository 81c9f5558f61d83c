"""Series operators and alias grouping on small rows, against brute force."""

import datetime as dt
import random

from petrolens.operators.graph import label_components
from petrolens.operators.series import (
    date_gaps,
    fill_forward_days,
    interpolate_years,
    rank_descending,
    trailing_days_mean,
    with_previous,
)
from petrolens.plans.country_reports import alias_groups

D = dt.date


def test_change_against_previous_present_day(spark):
    rows = [("p", D(2023, 1, 2), 2.0), ("p", D(2023, 1, 3), 3.0), ("p", D(2023, 1, 9), 0.0),
            ("p", D(2023, 1, 10), 5.0), (None, D(2023, 1, 2), 1.0), (None, D(2023, 1, 3), 2.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    out = with_previous(df, ["k"], "d", "v", "prev", "chg").orderBy("k", "d").collect()
    by_key = [(r["k"], r["prev"], r["chg"]) for r in out]
    assert by_key == [(None, None, None), (None, 1.0, 1.0), ("p", None, None), ("p", 2.0, 0.5),
                      ("p", 3.0, -1.0), ("p", 0.0, None)]


def test_rank_ties_share_and_leave_gap(spark):
    df = spark.createDataFrame([("p", 5.0), ("p", 5.0), ("p", 3.0), ("q", 0.1 + 0.2), ("q", 0.3)],
                               "k string, v double")
    out = sorted((r["k"], r["v"], r["r"]) for r in rank_descending(df, ["k"], "v", "r").collect())
    assert [x[2] for x in out] == [3, 1, 1, 1, 1]


def test_trailing_seven_days(spark):
    days = [D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 7), D(2023, 1, 8), D(2023, 1, 20)]
    df = spark.createDataFrame([("p", d, float(i)) for i, d in enumerate(days)], "k string, d date, v double")
    out = trailing_days_mean(df, ["k"], "d", "v", 7, "m", "n").orderBy("d").collect()
    assert [(r["m"], r["n"]) for r in out] == [(0.0, 1), (0.5, 2), (1.0, 3), (2.0, 3), (4.0, 1)]


def test_gaps_fill_and_interpolation(spark):
    df = spark.createDataFrame([("s", D(2023, 1, 1), 1.0), ("s", D(2023, 1, 4), 4.0), ("s", D(2023, 1, 5), 5.0),
                                ("t", D(2023, 1, 1), 7.0)], "k string, d date, v double")
    gaps = [tuple(r) for r in date_gaps(df, ["k"], "d").collect()]
    assert gaps == [("s", D(2023, 1, 2), D(2023, 1, 3), 2)]
    filled = sorted(tuple(r) for r in fill_forward_days(df, ["k"], "d", "v").collect())
    assert filled == [("s", D(2023, 1, 1), 1.0, False, D(2023, 1, 1)), ("s", D(2023, 1, 2), 1.0, True, D(2023, 1, 1)),
                      ("s", D(2023, 1, 3), 1.0, True, D(2023, 1, 1)), ("s", D(2023, 1, 4), 4.0, False, D(2023, 1, 4)),
                      ("s", D(2023, 1, 5), 5.0, False, D(2023, 1, 5)), ("t", D(2023, 1, 1), 7.0, False, D(2023, 1, 1))]
    years = spark.createDataFrame([("c", 2000, 10.0), ("c", 2003, 40.0), ("c", 2004, 0.0)],
                                  "k string, year bigint, v double")
    out = sorted(tuple(r) for r in interpolate_years(years, ["k"], "year", "v").collect())
    assert out == [("c", 2000, 10.0, False), ("c", 2001, 20.0, True), ("c", 2002, 30.0, True),
                   ("c", 2003, 40.0, False), ("c", 2004, 0.0, False)]


def _brute_groups(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            if any(rows[i][c] is not None and rows[i][c] == rows[j][c] for c in (1, 2, 3)):
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(i)
    out = []
    for i, r in enumerate(rows):
        members = groups[find(i)]
        names = [rows[m][0] for m in members if rows[m][0] is not None]
        out.append((*r, min(names) if names else None, len(members)))
    return sorted(out, key=repr)


def test_alias_groups_match_union_find(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        def code(p):
            return None if rng.random() < 0.2 else f"{p}{rng.randrange(40)}"
        rows.append((f"country {rng.randrange(1000)}", code("a"), code("b"), code("n")))
    rows.append(("chain a", "x1", None, None))
    rows.append(("chain b", "x1", "y1", None))
    rows.append(("chain c", None, "y1", "z1"))
    df = spark.createDataFrame(rows, "country string, alpha_2_code string, alpha_3_code string, numeric_code string")
    got = sorted((tuple(r) for r in alias_groups(df).collect()), key=repr)
    assert got == _brute_groups(rows)


def test_components_settle_on_long_chain(spark):
    rows = [(i, f"v{i // 2}" if i % 2 == 0 else f"v{(i - 1) // 2}", f"w{(i + 1) // 2}") for i in range(40)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    out = label_components(df, "id", ["a", "b"])
    assert {r["component"] for r in out.collect()} == {0}


def test_spread_rank_equals_window_rank_on_a_hot_group(spark):
    from petrolens.operators.series import rank_descending_spread

    rng = random.Random(11)
    rows = [("hot" if i % 4 else (None if i % 8 == 0 else f"g{i % 5}"), float(rng.randrange(300)) / 8)
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = sorted((r["g"] or "", r["v"], r["r"]) for r in rank_descending(df, ["g"], "v", "r").collect())
    got = sorted((r["g"] or "", r["v"], r["r"]) for r in
                 rank_descending_spread(df, ["g"], "v", "r", slices=12).collect())
    assert got == want
