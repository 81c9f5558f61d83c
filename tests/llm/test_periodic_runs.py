import hashlib
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from petrolens.llm.periodic_runs import collapse_runs, periodic_runs, run_digests, runs_of


def every_run(words, at_least=24, times=3):
    """All runs by trying every start and period."""
    found, n = [], len(words)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smallest = not any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > start and length >= max(at_least, times * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9)).map(lambda x: x[0] * x[1])


@given(st.lists(pieces, max_size=6), st.sampled_from([3, 6, 24]))
@settings(max_examples=400, deadline=None)
def test_runs_equal_those_of_every_start_and_period(parts, at_least):
    words = [w for part in parts for w in part]
    assert list(zip(*(x.tolist() for x in runs_of(np.array(words, np.int64), at_least)))) == every_run(words, at_least)


TEXTS = [None, "", " \n ", "a b c", "no  no\tno " * 9, "x " + "one two three " * 8 + "one two four", "ä " * 30 + "end " * 30, "a b " * 5 + "c " + "a b " * 5]


def test_reports_and_collapsed_texts(spark):
    rows = [(k, t, k) for k, t in enumerate(TEXTS)] + [(None, TEXTS[5], None), (5, TEXTS[5], 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, run int")
    runs = {(r.doc_id, *r.run) for r in periodic_runs(docs).collect()}
    assert runs == {(i, *run) for i, t, _ in rows for run in every_run((t or "").split())}
    want = []
    for i, t, _ in rows:
        words = (t or "").split()
        found = every_run(words)
        dropped = {k for start, length, period in found for k in range(start + period, start + length)}
        text = " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(found, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in found)
        want.append((i, len(found), *best, best[1] and 1000 * best[1] // best[2], hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, run_digests(docs).collect()), key=repr) == sorted(want, key=repr)
    texts = {r.doc_id: r.text for r in collapse_runs(docs).where("run IS NOT NULL").collect()}
    assert texts == dict(enumerate(TEXTS)) | {4: "no", 5: "x one two three four", 6: "ä end"}
    assert collapse_runs(docs).columns == docs.columns
    assert run_digests(docs.limit(0)).count() == periodic_runs(docs.limit(0)).count() == collapse_runs(docs.limit(0)).count() == 0


def test_very_long_texts(spark):
    loop = " ".join(f"w{k}" for k in range(1000))
    texts = ["again " * 500_000, f"{loop} " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: tuple(r.run) for r in periodic_runs(docs).collect()} == {0: (0, 500_000, 1), 1: (0, 500_000, 1000)}
    assert {r.doc_id: r.text for r in collapse_runs(docs).collect()} == {0: "again", 1: loop}
