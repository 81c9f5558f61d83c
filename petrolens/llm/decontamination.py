"""Finding passages of benchmark items in training documents.

Benchmark items are cut into windows of neighbouring words.  The windows form a
set that every task holds; documents are scanned once against it, without a
shuffle, and each hit is confirmed on the words themselves.  The set is held in
memory, so its size is measured first: a benchmark above ``set_bytes`` is cut
into parts that fit, and the documents are scanned once per part.

Words are longest runs of letters, digits and non-ASCII characters, with ASCII
capitals lowered.  An item with fewer words than a window is one window of all
its words; an item without words has none.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petrolens.llm.words import ALPHANUMERIC, Texts, Words, run_hashes, texts_of, whole_groups, words_of
from petrolens.session import work_root
from petrolens.sources.tables import read_table

WINDOW_WORDS = 10
SET_BYTES = 64 << 20
_FILTER_BITS = 22
_BYTES_AT_ONCE = 2 << 20

HIT_FIELDS = "n_words long, hit_spans array<struct<start: int, end: int>>, item_ids array<string>"


def _plain(texts: Texts, words: Words, at: int, length: int) -> bytes:
    return b" ".join(texts.cut(words.starts[k], words.ends[k]) for k in range(at, at + length)).lower()


class WindowSet:
    """The windows of a set of items: for each length their sorted hashes and first words.

    Words are kept as places in the items' text, so the set takes some five times the
    memory of that text."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.item_ids = [item_id for item_id, _ in items]
        self.texts = texts_of(pa.array([text for _, text in items], pa.large_string()))
        words = words_of(self.texts, ALPHANUMERIC)
        place = np.min_scalar_type(len(self.texts.data))
        self.words = Words(words.starts.astype(place), words.ends.astype(place), words.first, words.hashes[:0])
        lengths = np.minimum(np.diff(words.first), window)
        of_word = np.repeat(lengths, np.diff(words.first))
        left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(of_word))
        self.windows = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            at = np.flatnonzero((of_word == length) & (left >= length))
            hashes = run_hashes(words.hashes, length)[at]
            order = np.argsort(hashes)
            self.windows[length] = hashes[order], at[order].astype(place)

    def _items(self, length: int, window_hash: int, plain: bytes) -> frozenset:
        """Ids of the items that hold the window ``plain``."""
        keys, places = self.windows[length]
        low, high = (np.searchsorted(keys, np.uint64(window_hash), side) for side in ("left", "right"))
        same = [at for at in places[low:high].tolist() if _plain(self.texts, self.words, at, length) == plain]
        return frozenset(self.item_ids[i] for i in np.searchsorted(self.words.first, same, side="right") - 1)

    def hits(self, texts: Texts, words: Words) -> Iterator[tuple[int, int, frozenset]]:
        """First word, length and items of every occurrence, lengths in turn.

        Windows in the same items share one set, so a passage of many items is held once."""
        sets: dict[frozenset, frozenset] = {}
        for length, (keys, _) in self.windows.items():
            hashes = run_hashes(words.hashes, length)
            marked = np.zeros(1 << _FILTER_BITS, dtype=bool)
            shift = np.uint64(64 - _FILTER_BITS)
            marked[keys >> shift] = True
            likely = np.flatnonzero(marked[hashes >> shift])
            place = np.minimum(np.searchsorted(keys, hashes[likely]), len(keys) - 1)
            likely = likely[keys[place] == hashes[likely]]
            owner = np.searchsorted(words.first, likely, side="right") - 1
            known: dict[bytes, frozenset] = {}
            for at in likely[words.first[owner + 1] >= likely + length].tolist():
                plain = _plain(texts, words, at, length)
                if plain not in known:
                    ids = self._items(length, int(hashes[at]), plain)
                    known[plain] = sets.setdefault(ids, ids)
                if known[plain]:
                    yield at, length, known[plain]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _hit_columns(column: pa.Array, windows: WindowSet) -> tuple[list, list, list]:
    """Number of words, merged hit word spans and item ids of each text."""
    texts = texts_of(column)
    n_words: list[int] = []
    spans, items = defaultdict(list), defaultdict(set)
    for k, _, part in whole_groups(texts, _BYTES_AT_ONCE):
        words = words_of(part, ALPHANUMERIC)
        n_words += np.diff(words.first).tolist()
        for at, length, ids in windows.hits(part, words):
            i = int(np.searchsorted(words.first, at, side="right")) - 1
            spans[k + i].append((at - int(words.first[i]), at - int(words.first[i]) + length))
            items[k + i].add(ids)
    every = range(len(texts))
    return (n_words, [_merge(spans[i]) if i in spans else [] for i in every],
            [sorted(x for x in frozenset().union(*items[i]) if x is not None) if i in items else [] for i in every])


def _parts(benchmark: DataFrame, id_col: str, text_col: str, set_bytes: int) -> Iterator[list]:
    """The benchmark's items in parts whose texts hold about ``set_bytes`` at most."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 if total <= set_bytes else 1 + 2 * total // set_bytes
    for k in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k)
        yield [tuple(r) for r in part.distinct().collect()]


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, set_bytes: int = SET_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (merged [start, end) word positions inside an
    occurrence of a window) and ``item_ids`` (items with an occurring window, sorted as strings).

    A column of ``docs`` that has one of these names is replaced.  NULL and empty texts have no
    words.  Repeated rows are scanned each on its own; items that share an id count as one item;
    windows of items without id are hits of no item."""
    spark = docs.sparkSession
    work_root(spark)
    kept = docs.drop(*(n for n in ("n_words", "hit_spans", "item_ids") if n != text_col))
    scanned = None
    for items in _parts(benchmark, item_id_col, item_text_col, set_bytes):
        shared = spark.sparkContext.broadcast(WindowSet(items, window))
        scanned = _scan(kept if scanned is None else scanned.checkpoint(), shared, text_col, scanned is not None)
    return scanned


def _scan(docs: DataFrame, shared, text_col: str, more: bool) -> DataFrame:
    """One pass over the documents; ``more``: add to the hits of earlier passes."""
    own = [c for c in docs.columns if not more or c not in ("n_words", "hit_spans", "item_ids")]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = _hit_columns(batch.column(text_col), shared.value)
            if more:
                old = [[(s["start"], s["end"]) for s in x] for x in batch.column("hit_spans").to_pylist()]
                spans = [_merge(a + b) for a, b in zip(old, spans)]
                items = [sorted({*a, *b}) for a, b in zip(batch.column("item_ids").to_pylist(), items)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(n_words, pa.int64()),
                 pa.array([[{"start": s, "end": e} for s, e in x] for x in spans], span),
                 pa.array(items, pa.list_(pa.string()))],
                names=[*own, "n_words", "hit_spans", "item_ids"])

    return docs.mapInArrow(scan, StructType([*docs.select(*own).schema, *StructType.fromDDL(HIT_FIELDS)]))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        window: int = WINDOW_WORDS, set_bytes: int = SET_BYTES) -> DataFrame:
    """The documents without any benchmark window, with all their own columns."""
    spark = docs.sparkSession
    work_root(spark)
    for k, items in enumerate(_parts(benchmark, item_id_col, item_text_col, set_bytes)):
        shared = spark.sparkContext.broadcast(WindowSet(items, window))
        docs = _without_hits(docs.checkpoint() if k else docs, shared, text_col)
    return docs


def _without_hits(docs: DataFrame, shared, text_col: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, spans, _ = _hit_columns(batch.column(text_col), shared.value)
            yield batch.filter(pa.array([not x for x in spans], pa.bool_()))

    return docs.mapInArrow(scan, docs.schema)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which: the number of words
    and of hit words, the number of items found and a digest of their ids."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = contaminated_spans(docs, read_table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
