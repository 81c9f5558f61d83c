"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens, on which byte-pair merges work separately, so
each distinct one is encoded once and its ids are joined back by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from petrolens.llm.distinct_words import SHARES, encoded, gather
from petrolens.llm.vocabulary import piece_encoding_of, pre_tokens, token_bytes, vocabulary_bytes
from petrolens.llm.words import Texts, whole_groups
from petrolens.sources.tables import read_table

SPLIT_BYTES = 1 << 18


def _split(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The texts, and where each pre-token starts."""
    parts = [texts.bounds[k] + pre_tokens(part.data.tobytes(), part.bounds) for k, _, part in whole_groups(texts, SPLIT_BYTES)]
    return texts, np.concatenate([np.empty(0, np.int64), *parts])


def _encoded(docs: DataFrame, ranks: bytes, id_col: str, text_col: str, shares: int, columns: str, finish) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoder():
        encode = piece_encoding_of(shared.value).encode_ordinary
        return lambda words: [encode(word.decode("utf-8", "replace")) for word in words]

    return encoded(docs, id_col, text_col, _split, encoder, lambda lists: finish(lists, shared), columns, shares)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     shares: int = SHARES, with_text: bool = False) -> DataFrame:
    """``id_col`` and ``tokens``, the ids of each whole text, without special tokens; ``with_text``
    adds ``text``, decoded again from them.

    One row per row of ``docs``, repeated and NULL ids included; NULL and empty
    texts have no tokens.  ``docs`` is read twice and must come in the same order
    both times, as a table does; otherwise the job fails.  ``shares`` is the
    number of parts the distinct words are dealt into."""
    if with_text:
        return _encoded(docs, ranks, id_col, text_col, shares, "tokens array<int>, text string",
                        lambda lists, shared: [lists, decoded(lists, shared.value).cast(pa.string())])
    return _encoded(docs, ranks, id_col, text_col, shares, "tokens array<int>", lambda lists, _: [lists])


def decoded(lists: pa.ListArray, ranks: bytes) -> pa.BinaryArray:
    """The bytes that each list of tokens stands for, looked up in the table of token bytes."""
    table, first = token_bytes(ranks)
    data, ends = gather(table, first, np.asarray(lists.flatten()))
    bounds = ends[np.append(0, np.cumsum(np.asarray(lists.value_lengths().fill_null(0)), dtype=np.int64))]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())


def decode_documents(encoded: DataFrame, ranks: bytes, tokens_col: str = "tokens", decoded_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its tokens stand for; NULL tokens give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    names = [c for c in encoded.columns if c != decoded_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = decoded(batch.column(tokens_col), shared.value)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), found], names=[*names, decoded_col])

    fields = [*encoded.select(*names).schema, *StructType.fromDDL(f"`{decoded_col}` binary")]
    return encoded.mapInArrow(decode, StructType(fields))


def _digests(lists: pa.ListArray, ranks) -> list[pa.Array]:
    ids = [hashlib.sha256(np.asarray(x.values).astype("<u4")).hexdigest() for x in lists]
    texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded(lists, ranks.value)]
    return [lists.value_lengths().cast(pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]


def round_trip_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                       shares: int = SHARES) -> DataFrame:
    """Documents encoded as by ``encode_documents`` and decoded again: the number of tokens, and
    SHA-256 digests of the ids (as little-endian unsigned 32-bit integers) and of the decoded bytes."""
    return _encoded(docs, ranks, id_col, text_col, shares, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, a digest of the ids and
    one of the decoded bytes."""
    return round_trip_digests(read_table(spark, source_dir, "documents"), vocabulary_bytes())
