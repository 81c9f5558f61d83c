"""SentencePiece encoding and decoding of whole texts.

A SentencePiece model writes blanks as markers and puts one before the text.
Where no piece of the vocabulary crosses from a letter to a marker, merges never
cross there either.  So texts are cut before each run of markers, each distinct
marked word is encoded once, and its ids are joined back by position.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from petrolens.llm.distinct_words import SHARES, encoded, gather
from petrolens.llm.words import Texts
from petrolens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
_BLANK = ord(" ")


def model_bytes(path: str | None = None) -> bytes:
    """The model at ``path``, or the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def processor_of(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _id_texts(model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every id as decimal text behind a blank, end to end, and where each starts."""
    texts = [b" %d" % i for i in range(processor_of(model).get_piece_size())]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def check_model(model: bytes) -> None:
    """Refuse models whose pieces can cross words, or that change texts beyond marking their blanks."""
    processor = processor_of(model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("the model has pieces that go on behind a blank; its words cannot be encoded on their own")
    probe = "  ﬁ½  　é\t. "
    if processor.normalize(probe) != MARKER + probe.replace(" ", MARKER):
        raise ValueError("the model changes texts before encoding; only models that mark blanks alone are supported")


def marked_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The texts with a blank before each that isn't empty, and where each run of blanks starts.

    The marker itself counts as a blank, as it does in the library."""
    marker = MARKER.encode()
    if marker in texts.data.tobytes():
        parts = [texts.cut(a, b).replace(marker, b" ") for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
        texts = Texts(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    filled = np.diff(texts.bounds) > 0
    opening = texts.bounds[:-1][filled]
    data = np.insert(texts.data, opening, _BLANK)
    bounds = texts.bounds + np.append(0, np.cumsum(filled))
    blank = data == _BLANK
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    starts[opening + np.arange(len(opening))] = True
    return Texts(data, bounds), np.flatnonzero(starts)


def _encoder(shared):
    processor = processor_of(shared.value)
    lone = [processor.piece_to_id(MARKER)]

    def encode(words: list[bytes]) -> list[list[int]]:
        # The library puts a marker before what it encodes, which stands for each word's first blank.
        found = processor.encode([word[1:].decode("utf-8", "replace") for word in words], num_threads=1)
        return [ids or lone for ids in found]

    return encode


def _with_end(lists: pa.ListArray, end: int) -> pa.ListArray:
    """The lists with the id ``end`` behind each."""
    bounds = np.append(0, np.cumsum(np.asarray(lists.value_lengths()), dtype=np.int64))
    ids = np.insert(np.asarray(lists.flatten()), bounds[1:], end)
    return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(ids.astype(np.int32)))


def _encoded(docs: DataFrame, model: bytes, id_col: str, text_col: str, shares: int, columns: str, finish) -> DataFrame:
    check_model(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def ended(lists: pa.ListArray) -> list[pa.Array]:
        return finish(_with_end(lists, processor_of(shared.value).eos_id()), shared)

    return encoded(docs, id_col, text_col, marked_words, lambda: _encoder(shared), ended, columns, shares)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", shares: int = SHARES) -> DataFrame:
    """``id_col`` and ``tokens``, the piece ids of each whole text and the end id.

    One row per row of ``docs``, repeated and NULL ids included; NULL and empty texts have the end id
    alone.  ``docs`` is read twice and must come in the same order both times, as a table does.
    ``shares`` is the number of parts the distinct words are dealt into."""
    return _encoded(docs, model, id_col, text_col, shares, "tokens array<int>", lambda lists, _: [lists])


def decode_pieces(encoded_docs: DataFrame, model: bytes, tokens_col: str = "tokens", decoded_col: str = "decoded") -> DataFrame:
    """``encoded_docs`` with the text that its tokens stand for; NULL tokens give an empty text."""
    shared = encoded_docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in encoded_docs.columns if c != decoded_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = processor_of(shared.value).decode
        for batch in batches:
            texts = pa.array([decode_ids(ids.as_py() or []) for ids in batch.column(tokens_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), texts], names=[*names, decoded_col])

    fields = [*encoded_docs.select(*names).schema, *StructType.fromDDL(f"`{decoded_col}` string")]
    return encoded_docs.mapInArrow(decode, StructType(fields))


def _digests(lists: pa.ListArray, shared) -> list[pa.Array]:
    numbers, first = _id_texts(shared.value)
    decode = processor_of(shared.value).decode
    ids, texts = [], []
    for tokens in lists:
        found = np.asarray(tokens.values)
        written, _ = gather(numbers, first, found)
        ids.append(hashlib.sha256(written[1:]).hexdigest())
        texts.append(hashlib.sha256(decode(found.tolist()).encode()).hexdigest())
    return [lists.value_lengths().cast(pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]


def piece_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", shares: int = SHARES) -> DataFrame:
    """Documents encoded as by ``encode_pieces`` and decoded again: the number of tokens, and SHA-256
    digests of the ids (decimal, joined by blanks) and of the decoded text."""
    return _encoded(docs, model, id_col, text_col, shares, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with the SentencePiece model and decoded again: its number of tokens, a
    digest of the ids and one of the decoded text."""
    return piece_digests(read_table(spark, source_dir, "documents"), model_bytes())
