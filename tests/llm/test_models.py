import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from petrolens.llm.recurrent import gradients, new_parameters
from petrolens.llm.resampling import BUCKETS, documents_like_good_ones, highest, resample, word_buckets
from petrolens.llm.toxicity import fit, held_out, remove_toxic, with_toxicity
from petrolens.llm.words import run_hashes, texts_of


def test_toxicity_on_held_out_documents(spark, prose):
    # "zakkerol" and words that start with "grubb" stand for insults.
    texts = {k: prose(40).split(" ") for k in range(1200)}
    for k in range(0, 1200, 4):
        for place in (k % 12, 14 + k % 11, 27 + k % 10):
            texts[k][place] = "zakkerol" if k % 8 else f"grubb{texts[k][3]}"
    rows = [(k, " ".join(t), "en") for k, t in texts.items()] + [(9000, None, "en"), (9001, "", "en"), (None, prose(30), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in texts] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit(docs, labels, steps=200)
    scored = with_toxicity(docs, model).withColumn("held_out", held_out()).collect()
    assert len(scored) == len(rows) and all(0 <= r.toxicity <= 1 for r in scored)
    held = [(r.doc_id % 4 == 0, r.toxicity >= 0.5) for r in scored if r.held_out and r.doc_id < 1200]
    assert len(held) > 50 and np.mean([a == b for a, b in held]) > 0.9
    kept = remove_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.toxicity < 0.5 for r in scored)


def test_toxicity_is_learned_from_long_documents(spark, prose):
    # "zakkerol" stands for an insult; all texts that hold it are long.
    texts = {k: prose(400 if k % 4 == 0 or k % 4 == 1 else 40).split(" ") for k in range(400)}
    for k in range(0, 400, 4):
        texts[k][k % 7::8] = ["zakkerol"] * len(texts[k][k % 7::8])
    assert min(len(" ".join(texts[k])) for k in range(0, 400, 4)) > 3000
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in texts], "doc_id long, toxic int")
    scored = with_toxicity(docs, fit(docs, labels, steps=60)).where(held_out()).collect()
    assert np.mean([(r.doc_id % 4 == 0) == (r.toxicity >= 0.5) for r in scored]) > 0.9


def test_slopes_of_texts_read_in_portions(monkeypatch, prose):
    monkeypatch.setattr("petrolens.llm.recurrent._BYTES_TO_LEARN", 700)
    texts, labels = texts_of(pa.array([prose(300), prose(20), "", prose(90)])), np.array([1, 0, 1, 0])
    p = {k: v.astype(np.float64) for k, v in new_parameters().items()}
    _, slopes = gradients(p, texts, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-2, -1e-2):
            moved = p | {name: p[name].copy()}
            moved[name][at] += step
            losses.append(gradients(moved, texts, labels)[0])
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slope[at], rel=0.02), name


def test_without_labels_of_both_kinds_scores_equal_their_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert {r.toxicity < 0.01 for r in with_toxicity(docs, fit(docs, known)).collect()} == {True}


def test_resampling_prefers_texts_like_the_target(spark, prose):
    good = [(k, prose(40)) for k in range(300)]
    junk = [(k, " ".join(f"{w}%%" for w in prose(40).split())) for k in range(300, 400)]
    odd = [(900, None), (901, ""), (None, "x"), (5, good[5][1])]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string")
    drawn = resample(docs, word_buckets(docs.where("doc_id < 300")), 0.75)
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == round(0.75 * 404)
    assert sum(i is not None and 300 <= i < 400 for i in ids) < 5
    assert resample(docs.limit(0), word_buckets(docs), 0.5).count() == 0


def test_weights_equal_those_of_plain_counting(spark, monkeypatch, prose):
    monkeypatch.setattr("petrolens.llm.resampling._BYTES_AT_ONCE", 5000)
    texts = {k: prose(30 + k) for k in range(40)} | {40: None, 41: "", 42: prose(1).split(".")[0]}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, log_weight int")
    target = word_buckets(docs.where("doc_id % 3 = 0"))
    number = {}
    for r in word_buckets(docs).collect():
        number[r.doc_id] = np.frombuffer(r.buckets, "<u2").tolist()
    assert {k: len(v) for k, v in number.items()} == {k: len(t.split()) for k, t in texts.items() if t}

    def features(k):
        words = number.get(k, [])
        pairs = run_hashes(np.array(words, np.uint64), 2) % np.uint64(BUCKETS)
        return [*words, *pairs.tolist()]

    models = [Counter(f for k in texts if every or k % 3 == 0 for f in features(k)) for every in (False, True)]
    share = lambda model, f: (model[f] + 1) / (model.total() + BUCKETS)
    found = {r.doc_id: r.log_weight for r in resample(docs, target, 1.0).collect()}
    assert found == pytest.approx({k: sum(math.log(share(models[0], f) / share(models[1], f)) for f in features(k)) for k in texts})


def test_all_good_texts_count_for_the_target(spark, scratch, monkeypatch):
    docs = spark.range(20_100).selectExpr("id as doc_id", "concat('text ', id) as text")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id >= 50) as quality", "0 as toxic").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr("petrolens.llm.resampling.resample", lambda docs, target, share: target)
    assert documents_like_good_ones(spark, scratch).count() == 20_050


@pytest.mark.parametrize("n", [0, 1, 77, 500, 600])
def test_highest_equals_a_full_sort(spark, monkeypatch, n):
    monkeypatch.setattr("petrolens.llm.resampling._FEW_ROWS", 10)
    values = [(k, float(k % 37) if k % 5 else 1e6 + k) for k in range(500)]
    found = highest(spark.createDataFrame(values, "id int, v double"), "v", n, ["id"])
    assert sorted(r.id for r in found.collect()) == sorted(i for i, _ in sorted(values, key=lambda x: (-x[1], x[0]))[:n])
