import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petrolens.llm.word_pieces import MARKER, _encoder, decode_pieces, encode_pieces, marked_words, model_bytes, piece_digests, processor_of
from petrolens.llm.words import Texts

TEXTS = ["Two  blanks , and\ttabs\n\nhere ", None, "", " ", "   ", "▁a▁ b", "café 中文 \U0001f600​ 　x", "\x00 \x07", "<s> </s> <unk> <0x41>",
         "a" * 5000, " " * 5000]


class Shared:
    def __init__(self, value):
        self.value = value


@given(st.lists(st.text(alphabet=" \n\ta1.é▁中\U0001f600ethr", max_size=14), max_size=5))
@settings(max_examples=300, deadline=None)
def test_marked_words_are_encoded_as_the_library_encodes_whole_texts(texts):
    parts = [t.encode() for t in texts]
    bounds = np.cumsum([0, *map(len, parts)])
    whole, starts = marked_words(Texts(np.frombuffer(b"".join(parts), np.uint8), bounds))
    ends = np.append(starts[1:], whole.bounds[-1])
    apart = [i for ids in _encoder(Shared(model_bytes()))([whole.cut(a, b) for a, b in zip(starts, ends)]) for i in ids]
    assert apart == [i for t in texts for i in processor_of(model_bytes()).encode(t)]


def test_round_trip_equals_the_library(spark):
    library = processor_of(model_bytes())
    rows = [(k, t, "own") for k, t in enumerate(TEXTS)] + [(None, "same", None), (0, TEXTS[0], "own"), (0, TEXTS[0], "own")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string")
    found = decode_pieces(encode_pieces(docs, model_bytes(), shares=4), model_bytes()).collect()
    want = [(str(i), ids := library.encode(t or "", add_eos=True), library.decode(ids)) for i, t, _ in rows]
    assert sorted((str(r.doc_id), r.tokens, r.decoded) for r in found) == sorted(want)
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_digests(docs, model_bytes()).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests == {(None if i == "None" else int(i), len(ids), sha(" ".join(map(str, ids))), sha(text)) for i, ids, text in want}
    assert encode_pieces(docs.limit(0), model_bytes()).count() == 0


def test_very_long_texts(spark):
    texts = [" " * 1_500_000, "b" * 1_500_000, "one word " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    decoded = decode_pieces(encode_pieces(docs, model_bytes()), model_bytes())
    assert {r.doc_id: r.decoded for r in decoded.collect()} == dict(enumerate(texts))


def test_documents_of_the_tables_equal_the_library(spark, sf_small):
    library = processor_of(model_bytes())
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = {r.doc_id: r.tokens for r in encode_pieces(docs, model_bytes()).collect()}
    assert found == {r.doc_id: library.encode(r.text or "", add_eos=True) for r in docs.collect()}


def test_models_that_cross_words_are_refused(monkeypatch):
    from petrolens.llm import word_pieces

    class Crossing:
        get_piece_size = staticmethod(lambda: 1)
        id_to_piece = staticmethod(lambda i: f"of{MARKER}the")

    monkeypatch.setattr(word_pieces, "processor_of", lambda model: Crossing)
    with pytest.raises(ValueError, match="behind a blank"):
        word_pieces.check_model(b"")
