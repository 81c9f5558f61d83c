import re

from petrolens.llm.near_duplicates import keep_one_of_each, near_duplicates


def by_hand(docs, shingle, percent):
    """Set sizes and components, comparing every pair."""
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k:k + shingle]) for k in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
        sets[i] = runs
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(component[a], component[b])
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    return sorted((i, len(sets[i]), component[i]) for i in sets)


def edited(text, every, mark):
    return " ".join(f"{w}{mark}" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


def test_components_equal_a_comparison_of_all_pairs(spark, prose):
    base, other = prose(120), prose(60)
    docs = [(k, edited(base, 6 + k, f"q{k}")) for k in range(40)]  # alike to very different degrees
    docs += [(100, edited(base, 7, "q1")), (101, base.upper()), (102, base), (103, None), (104, ""), (105, "One"),
             (106, "one"), (107, "one two"), (108, other), (109, other + " end"), (110, " \n\t ")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted(tuple(r) for r in near_duplicates(frame, shingle=2).collect())
    assert found == by_hand(docs, 2, 80)


def test_one_of_each_group_stays_with_its_columns(spark, prose):
    text, other = prose(200), prose(50)
    rows = [(1, text, "x"), (2, text, "y"), (3, other, "z"), (3, other, "z"), (None, text, "n"), (4, None, "e"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "n"), (1, "x"), (3, "z"), (4, "e"), (5, "e")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
