"""Encoding whole texts by encoding each distinct word once.

For vocabularies whose tokens never cross from one word into the next.  A block
of neighbouring documents keeps its words as places in a list of the block's
distinct ones.  Those lists are dealt by a hash of the word, so equal words of
many blocks meet in one task and are encoded once there.  The ids go back to
their block, where each document is put together again by position.

Words travel packed, one row for each block and share of the words, which keeps
the shuffles far below the size of the texts.  A very common word takes one
entry per block, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.llm.words import Texts, hash_spans, mix, texts_of, whole_groups

BLOCK_BYTES = 6 << 20
SHARES = 256
TASKS_TOGETHER = 256
KNOWN_WORDS = 500_000
_GATHERED_AT_ONCE = 1 << 18

_EXACT_BYTES = mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(9))


def pack(column: pa.Array) -> bytes:
    """An Arrow array as compressed bytes."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([column], names=["x"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Array:
    with pa.ipc.open_stream(data) as reader:
        return reader.read_next_batch().column(0)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, packed with their low bytes first and their high bytes last,
    which are mostly zero and take little room."""
    return pack(pa.array(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel()))


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.asarray(unpack(data)).reshape(4, -1).T).view("<u4").ravel()


def gather(values: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``chosen`` of ``values`` end to end, and where each one starts (one more for the end).

    Works on portions, so the places of the values, which take many times their room, are never all held."""
    sizes = np.diff(first)[chosen]
    ends = np.append(0, np.cumsum(sizes))
    found = np.empty(ends[-1], values.dtype)
    k = 0
    while k < len(sizes):
        end = max(k + 1, int(np.searchsorted(ends, ends[k] + _GATHERED_AT_ONCE, side="right")) - 1)
        shift = first[chosen[k:end]] - ends[k:end]
        found[ends[k]:ends[end]] = values[np.arange(ends[k], ends[end]) + np.repeat(shift, sizes[k:end])]
        k = end
    return found, ends


Split = Callable[[Texts], tuple[Texts, np.ndarray]]
"""Texts as they are to be encoded, and where their words start.  Words leave no byte out."""
Encoder = Callable[[], Callable[[list[bytes]], list[list[int]]]]
"""Made once in each task: a function that gives the token ids of each of some words."""


def _block(ids: pa.Array, texts: Texts, split: Split, shares: int) -> tuple[dict, list[bytes], np.ndarray]:
    """A block's documents, its distinct words packed by share, and the shares."""
    texts, starts = split(texts)
    bounds = np.append(starts, texts.bounds[-1])
    hashes = pa.array(hash_spans(texts.data, starts, bounds[1:], _EXACT_BYTES)).dictionary_encode()
    distinct, place = np.asarray(hashes.dictionary), np.asarray(hashes.indices)
    at = np.empty(len(distinct), np.int64)
    at[place] = np.arange(len(place))
    share = (distinct % np.uint64(shares)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data)])
    words = every.take(pa.array(at[order]))
    present, first = np.unique(share[order], return_index=True)
    packed = [pack(words.slice(a, b - a)) for a, b in zip(first, np.append(first[1:], len(words)))]
    # Common words get small numbers, which pack well.
    common = np.argsort(-np.bincount(place, minlength=len(distinct)), kind="stable")
    number = np.empty(len(common), np.int32)
    number[common] = np.arange(len(common), dtype=np.int32)
    counts = np.diff(np.searchsorted(starts, texts.bounds))
    name = hashlib.blake2b(texts.data, digest_size=16)
    name.update(pack(ids) + counts.tobytes())
    return {"block": name.digest(), "ids": ids, "counts": pack_numbers(counts), "places": pack_numbers(number[place]),
            "order": pack_numbers(rank[common]), "n_shares": len(present)}, packed, present


def _blocks(docs: DataFrame, split: Split, shares: int, words_only: bool) -> DataFrame:
    """Rows of documents, or rows of words, of every block.

    The words of every ``TASKS_TOGETHER`` tasks are encoded apart from the others, so that the work on
    one share is bounded and more machines help with larger corpora."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = TaskContext.get().partitionId() // TASKS_TOGETHER
        for batch in batches:
            texts = texts_of(batch.column("text"))
            for k, end, part in whole_groups(texts, BLOCK_BYTES):
                row, words, present = _block(batch.column("id").slice(k, end - k), part, split, shares)
                if words_only:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]] * len(words), pa.binary()), pa.array([together] * len(words), pa.int32()),
                         pa.array(present, pa.int32()), pa.array(words, pa.binary())],
                        names=["block", "together", "share", "words"])
                else:
                    ids = pa.ListArray.from_arrays(pa.array([0, len(row["ids"])], pa.int32()), row["ids"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]], pa.binary()), ids, pa.array([row["counts"]], pa.binary()),
                         pa.array([row["places"]], pa.binary()), pa.array([row["order"]], pa.binary()), pa.array([row["n_shares"]], pa.int32())],
                        names=["block", "ids", "counts", "places", "order", "n_shares"])

    if words_only:
        return docs.mapInArrow(blocks, "block binary, together int, share int, words binary")
    fields = StructType.fromDDL("block binary, ids array<int>, counts binary, places binary, order binary, n_shares int")
    fields["ids"].dataType.elementType = docs.schema["id"].dataType
    return docs.mapInArrow(blocks, fields)


def _encoded_words(words: DataFrame, encoder: Encoder) -> DataFrame:
    """The token ids of every word and their number, in the order of the packed words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = encoder()
        known: dict[bytes, list[int]] = {}
        share = None
        for batch in batches:
            tokens, sizes = [], []
            for own, data in zip(batch.column("share").to_pylist(), batch.column("words")):
                if own != share or len(known) > KNOWN_WORDS:
                    share, known = own, {}
                here = unpack(data.as_py()).to_pylist()
                new = [word for word in here if word not in known]
                known.update(zip(new, encode_words(new)))
                found = [known[word] for word in here]
                tokens.append(pack_numbers(np.fromiter(chain.from_iterable(found), np.int64)))
                sizes.append(pack_numbers(np.fromiter(map(len, found), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("share"), pa.array(tokens, pa.binary()), pa.array(sizes, pa.binary())],
                names=["block", "share", "tokens", "sizes"])

    dealt = words.repartition("together", "share").sortWithinPartitions("together", "share")
    return dealt.mapInArrow(encode, "block binary, share int, tokens binary, sizes binary")


def _token_lists(row: dict[str, pa.Scalar]) -> pa.ListArray:
    """The tokens of each document of a block."""
    parts = sorted((x["share"], x["tokens"], x["sizes"]) for x in row["parts"].as_py() or [])
    if len(parts) != row["n_shares"].as_py():
        raise RuntimeError("the documents were read in another order the second time; write them to a table first")
    none = [np.empty(0, np.uint32)]
    known = np.concatenate(none + [unpack_numbers(tokens) for _, tokens, _ in parts])
    first = np.append(0, np.cumsum(np.concatenate(none + [unpack_numbers(sizes) for *_, sizes in parts]), dtype=np.int64))
    places = unpack_numbers(row["order"].as_py())[unpack_numbers(row["places"].as_py())]
    tokens, ends = gather(known, first, places)
    words = np.append(0, np.cumsum(unpack_numbers(row["counts"].as_py()), dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(ends[words], pa.int32()), pa.array(tokens.view(np.int32)))


def _assembled(blocks: DataFrame, finish, fields: StructType) -> DataFrame:
    """The documents of every block, as ``finish`` makes them of their lists of tokens."""
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                yield pa.RecordBatch.from_arrays([row["ids"].values, *finish(_token_lists(row))], names=fields.names)

    return blocks.mapInArrow(assemble, fields)


def encoded(docs: DataFrame, id_col: str, text_col: str, split: Split, encoder: Encoder,
            finish: Callable[[pa.ListArray], list[pa.Array]], columns: str, shares: int = SHARES) -> DataFrame:
    """``id_col`` and the ``columns`` (a DDL string) that ``finish`` makes of the documents' lists of tokens.

    One row per row of ``docs``, repeated and NULL ids included; a NULL text counts as empty.
    ``docs`` is read twice and must come in the same order both times, as a table does; otherwise
    the job fails.  ``shares`` is the number of parts that distinct words are dealt into."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = _encoded_words(_blocks(texts, split, shares, words_only=True), encoder)
    parts = words.groupBy("block").agg(F.collect_set(F.struct("share", "tokens", "sizes")).alias("parts"))
    blocks = _blocks(texts, split, shares, words_only=False).join(parts, "block", "left")
    fields = StructType([StructField(id_col, texts.schema["id"].dataType), *StructType.fromDDL(columns)])
    return _assembled(blocks, finish, fields)
