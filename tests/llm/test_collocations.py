import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from petrolens.llm.collocations import collocations
from petrolens.llm.counting_filter import Packing, add_up, from_filter, to_filters


@given(st.integers(2, 5), st.integers(1, 40), st.integers(0, 9), st.randoms(use_true_random=False))
@settings(max_examples=200, deadline=None)
def test_filters_merge_and_give_back_every_count(size, bits, share_bits, dice):
    packing = Packing(size, bits)
    share_bits = min(share_bits, packing.width)
    some = [tuple(dice.choice([0, 1, (1 << bits) - 1, dice.getrandbits(bits)]) for _ in range(size)) for _ in range(40)]
    parts = [[dice.choice(some) for _ in range(dice.choice([0, 1, 90]))] for _ in range(3)]
    merged = {}
    for part in parts:
        columns = [np.array([t[j] for t in part], np.uint64) for j in range(size)]
        for share, data in to_filters(packing, *add_up(packing.pack(columns)), share_bits).items():
            merged.setdefault(share, []).append(from_filter(packing, data, share, share_bits))
    found = Counter()
    for filters in merged.values():
        lanes, counts = zip(*filters)
        lanes, counts = add_up([np.concatenate(lane) for lane in zip(*lanes)], np.concatenate(counts))
        for *numbers, n in zip(*(x.tolist() for x in packing.unpack(lanes)), counts.tolist()):
            assert tuple(numbers) not in found
            found[tuple(numbers)] = n
    assert found == Counter(t for part in parts for t in part)


def by_counting(rows, min_count, longest, top):
    """The same report from counters over all phrases."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    report = []
    for lang, own in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= own[p[i:j]]}
        for phrase, a in frequent.items():
            cuts = [(1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in covered:
                found.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            report.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(report)


def test_equal_to_counting_all_phrases(spark):
    dice = random.Random(3)
    words = ["New", "york", "Zürich", "of", "the", "a", "b-c", "\x00", "中文", "\U0001f600", "end"]
    text = lambda: "".join(dice.choice(words) + dice.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]) for _ in range(dice.choice([1, 9, 200])))
    rows = [(dice.choice(["en", "en", "de", None, "und"]), text()) for _ in range(120)] + [("en", None), ("fr", ""), ("fr", "." * 50), ("en", "new york " * 3000)]
    rows += rows[:20]
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, word int")
    for min_count, longest, top in ((3, 5, 50), (40, 3, 2000)):
        found = sorted(map(tuple, collocations(docs, min_count=min_count, longest=longest, top=top).collect()))
        assert found == by_counting(rows, min_count, longest, top)
        assert len(found) > 50 or longest == 3
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("lang = 'fr'")).count() == 0
