import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petrolens.llm.byte_pairs import decode_documents, decoded, encode_documents
from petrolens.llm.token_counts import section_tokens
from petrolens.llm.vocabulary import encoding_of, pre_tokens, vocabulary_bytes

TEXTS = ["Hello  world's end, it'll do!\n\n  x", None, "", "a" * 3000, " ", "été 中文 　\x85 12٣", "tab\tand\r\n'reuse're"]


@given(st.lists(st.text(alphabet=" \n\t'sretvlmdA1!é中　\xa0", max_size=12), max_size=4))
@settings(max_examples=300, deadline=None)
def test_pre_tokens_are_encoded_as_the_library_encodes_whole_texts(texts):
    encoding = encoding_of(vocabulary_bytes())
    parts = [t.encode() for t in texts]
    data = b"".join(parts)
    starts = np.append(pre_tokens(data, np.cumsum([0, *map(len, parts)])), len(data)).tolist()
    apart = [i for a, b in zip(starts, starts[1:]) for i in encoding.encode_ordinary(data[a:b].decode())]
    assert apart == [i for t in texts for i in encoding.encode_ordinary(t)]


def test_round_trip(spark):
    ranks = vocabulary_bytes()
    rows = [(k, t, "own") for k, t in enumerate(TEXTS)] + [(None, "same", None), (0, TEXTS[0], "own"), (0, TEXTS[0], "own")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string")
    found = decode_documents(encode_documents(docs, ranks, shares=4), ranks).collect()
    got = sorted((str(r.doc_id), r.tokens, bytes(r.decoded)) for r in found)
    assert got == sorted((str(i), encoding_of(ranks).encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_decoding_takes_little_more_memory_than_the_text():
    ranks = vocabulary_bytes()
    text = "the government announced measures yesterday " * 100_000
    lists = pa.array([encoding_of(ranks).encode_ordinary(text)], pa.list_(pa.int32()))
    decoded(lists, ranks)  # the table of token bytes stays in memory
    tracemalloc.start()
    found = decoded(lists, ranks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found[0].as_py() == text.encode()
    assert peak < 10 * len(text)


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_section_tokens_add_up_to_the_whole(spark, rule):
    ranks = vocabulary_bytes()
    texts = [*TEXTS, "one\n\n\ntwo  \n three", "é\né"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = section_tokens(docs, ranks, rule=rule).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == pytest.approx(len(encoding_of(ranks).encode_ordinary(text or "")))
        assert "".join(text[r.start:r.end] for r in own) == (text or "")


def test_tokens_across_a_border_follow_the_rule(spark):
    ranks = vocabulary_bytes()
    docs = spark.createDataFrame([(1, "a\n\n\nb")], "doc_id int, text string")
    # The three breaks are one token or more; whatever they are, the first section holds the first one's start.
    first = {rule: section_tokens(docs, ranks, rule=rule).where("section = 0").first().n_tokens for rule in ("first", "last", "share")}
    assert first["last"] <= first["share"] <= first["first"]
    with pytest.raises(ValueError):
        section_tokens(docs, ranks, rule="both")


def test_very_long_runs_of_white_space(spark):
    ranks = vocabulary_bytes()
    texts = [" " * 3_000_000 + "x", "one\n" + "\n" * 3_000_000, "a b " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    encoded = encode_documents(docs, ranks, with_text=True).collect()
    assert {r.doc_id: r.text for r in encoded} == dict(enumerate(texts))
    tokens = {r.doc_id: len(r.tokens) for r in encoded}
    counted = section_tokens(docs, ranks, separator="x").groupBy("doc_id").sum("n_tokens").collect()
    assert {r.doc_id: r[1] for r in counted} == tokens


def test_sections_of_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(7, "a\nb", 1)], "section int, text string, n_tokens int")
    found = section_tokens(docs, vocabulary_bytes(), id_col="section")
    assert found.columns == ["id", "section", "start", "end", "n_tokens"]
    assert sorted(map(tuple, found.select("id", "section").collect())) == [(7, 0), (7, 1)]
    assert section_tokens(docs.limit(0), vocabulary_bytes(), id_col="section").count() == 0


def test_section_tokens_equal_a_count_token_by_token(spark):
    ranks = vocabulary_bytes()
    texts = ["one, two\n\n  three\n", "né\n\n\n\n中文\r\n b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    want = {}
    for i, text in enumerate(texts):
        encoding, place, data = encoding_of(ranks), 0, text.encode()
        for token in encoding.encode_ordinary(text):
            want[i, data[:place].count(b"\n")] = want.get((i, data[:place].count(b"\n")), 0) + 1
            place += len(encoding.decode_single_token_bytes(token))
    found = {(r.doc_id, r.section): r.n_tokens for r in section_tokens(docs, ranks, rule="first").collect()}
    assert {k: n for k, n in found.items() if n} == want
