import pickle
import random
import re

from petrolens.llm.decontamination import WindowSet, contaminated_spans, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    """Hit word positions and item ids, comparing every window with every run of words."""
    found, ids, own = set(), set(), words(text)
    for item_id, item in items:
        theirs = words(item)
        n = min(window, len(theirs))
        wanted = {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else set()
        for k in range(len(own) - n + 1):
            if tuple(own[k:k + n]) in wanted:
                found |= set(range(k, k + n))
                ids.add(str(item_id))
    return len(own), sorted(found), sorted(ids)


ITEMS = [(1, "The quick brown fox jumps over the lazy dog"), (10, "Été à PARIS"), (2, "brown fox jumps"),
         (3, ""), (4, None), (5, "..."), (1, "quick brown fox jumps again"), (7, "x1")]
DOCS = [(1, "A QUICK, brown fox; jumps over the lazy cat. quick brown fox jumps again"), (2, None), (3, ""),
        (4, "été à paris été à Paris"), (5, "fox jumps over"), (5, "fox jumps over"), (None, "x1 " * 5000),
        (6, "brown"), (7, "fox jumps"), (8, "the lazy dog the quick brown fox")]


def test_spans_equal_a_search_by_hand(spark):
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in DOCS], "doc_id int, text string, item_id string, n_words int")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    want = sorted(((i, *by_hand(t, ITEMS, 4)) for i, t in DOCS), key=str)
    for set_bytes in (1 << 20, 40):  # at once, and in parts
        rows = contaminated_spans(docs, items, window=4, set_bytes=set_bytes).collect()
        got = [(r.doc_id, r.n_words, [k for s in r.hit_spans for k in range(s.start, s.end)], r.item_ids) for r in rows]
        assert sorted(got, key=str) == want
        clean = remove_contaminated(docs, items, window=4, set_bytes=set_bytes)
        assert clean.columns == docs.columns
        assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, _, hit, _ in want if not hit)


def test_neighbouring_documents_share_no_window(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three four")], "doc_id int, text string").coalesce(1)
    items = spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    assert all(not r.hit_spans for r in contaminated_spans(docs, items, window=4).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert contaminated_spans(docs.limit(0), items).count() == 0
    assert all(not r.item_ids for r in contaminated_spans(docs, items.limit(0)).collect())
    assert remove_contaminated(docs, items.limit(0)).count() == len(DOCS)


def test_the_window_set_takes_a_few_times_its_text():
    drawn = random.Random(1)
    items = [(str(i), " ".join(f"{drawn.getrandbits(20):x}" for _ in range(100))) for i in range(3000)]
    size = sum(len(text) for _, text in items)
    assert len(pickle.dumps(WindowSet(items, 10))) < 6 * size
