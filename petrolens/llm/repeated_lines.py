"""Removing runs of lines that stood earlier in the corpus.

A line here ends at a line break or at the end of a sentence, so a passage is
found again when it was wrapped differently or set into a paragraph.  Every
start of a line opens a window of the lines that follow, up to
``MATCH_WORDS`` words.  Of the windows inside each stretch of ``SURE_WORDS`` words the
one with the smallest hash is that stretch's fingerprint.  Two copies of a
stretch choose alike, so any run of that many words is sure to share one.

Fingerprints are joined with their earliest place in the corpus, which takes
one row per occurrence however common a passage is.  Each match is then
extended line by line in both directions, and the later run is deleted.  Every
deleted line stays in an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.llm.words import hash_spans, texts_of, whole_groups, words_of
from petrolens.session import work_root
from petrolens.sources.tables import read_table

MATCH_WORDS = 25
SURE_WORDS = 40
_BYTES_AT_ONCE = 3 << 20
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))
_SPAN = "array<struct<start: int, end: int>>"


@dataclass
class Lines:
    """Lines of a text column; those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    words_before: np.ndarray


def lines_of(column: pa.Array) -> Lines:
    """Lines with at least one word.  White space after a line belongs to it."""
    texts = texts_of(column)
    words = words_of(texts)
    opens = np.zeros(len(words.starts) + 1, dtype=bool)
    opens[words.first] = True
    opens[np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))] = True
    opens[1:][_SENTENCE_ENDS[texts.data[words.ends - 1]]] = True
    at = np.flatnonzero(opens[:-1])
    bounds = np.append(at, len(words.starts))
    return Lines(words.starts[at], np.searchsorted(at, words.first),
                 hash_spans(words.hashes, at, bounds[1:]), bounds)


def fingerprints(lines: Lines, match_words: int, sure_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines where a chosen window starts, and the windows' hashes."""
    n = len(lines.hashes)
    text_end = np.repeat(lines.first[1:], np.diff(lines.first))
    match_end, sure_end = (np.searchsorted(lines.words_before, lines.words_before[:-1] + w) for w in (match_words, sure_words))
    whole = match_end <= text_end
    starts = np.flatnonzero(whole)
    hashes = np.full(n + 1, np.iinfo(np.uint64).max, np.uint64)
    hashes[starts] = hash_spans(lines.hashes, starts, match_end[starts])
    # Windows that end within a stretch are those that start before its last one.
    stretch = np.flatnonzero(sure_end <= text_end)
    beyond = np.searchsorted(match_end, sure_end[stretch], side="right")
    chosen = np.zeros(n, dtype=bool)
    if len(stretch):
        smallest = np.minimum.reduceat(hashes, np.stack([stretch, beyond], axis=1).ravel())[::2]
        for step in range(int((beyond - stretch).max())):
            inside = stretch + step < beyond
            at = stretch[inside] + step
            chosen[at[hashes[at] == smallest[inside]]] = True
    at = np.flatnonzero(chosen)
    return at, hashes[at]


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few MB of ``text``, which bound what a task holds beside them."""
    for batch in batches:
        for k, end, _ in whole_groups(texts_of(batch.column("text")), _BYTES_AT_ONCE):
            yield batch.slice(k, end - k)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def _lined(docs: DataFrame, match_words: int, sure_words: int) -> DataFrame:
    """Line hashes and distinct fingerprints of every document, with all places of each."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_once(batches):
            lines = lines_of(batch.column("text"))
            at, hashes = fingerprints(lines, match_words, sure_words)
            text = np.searchsorted(lines.first, at, side="right") - 1
            order = np.lexsort((at, hashes, text))
            at, hashes, text = at[order], hashes[order], text[order]
            new = np.append(True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]))[:len(at)]
            each = np.append(np.flatnonzero(new), len(at))
            cuts = np.searchsorted(text[new], np.arange(batch.num_rows + 1))
            places = _lists((at - lines.first[text]).astype(np.int32), each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), _lists(lines.hashes.view(np.int64), lines.first),
                 _lists(hashes[new].view(np.int64), cuts), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), places)],
                names=["row", "lines", "prints", "places"])

    fields = StructType.fromDDL("lines array<long>, prints array<long>, places array<array<int>>")
    return docs.mapInArrow(scan, StructType([docs.schema["row"], *fields]))


def _run_around(same: np.ndarray, at: int) -> tuple[int, int]:
    """The run of True values around position ``at``."""
    breaks = np.flatnonzero(~same)
    k = int(np.searchsorted(breaks, at))
    return int(breaks[k - 1]) + 1 if k else 0, int(breaks[k]) if k < len(breaks) else len(same)


def extend(later: np.ndarray, earlier: np.ndarray, matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """[start, end) runs of ``later`` that equal lines of ``earlier`` around the matched places.

    A match inside the run just found can only add to it if it goes on past one of
    its ends; otherwise it is skipped."""
    runs: list[tuple[int, int]] = []
    for at, there in sorted(matches):
        shift = at - there
        low, high = max(0, shift), min(len(later), len(earlier) + shift)
        if runs and at < runs[-1][1]:
            first, last = runs[-1]
            before = first > low and later[first - 1] == earlier[first - 1 - shift]
            if not before and not (last < high and later[last] == earlier[last - shift]):
                continue
        start, end = _run_around(later[low:high] == earlier[low - shift:high - shift], at - low)
        start, end = start + low, end + low
        while runs and start <= runs[-1][1]:
            first, last = runs.pop()
            start, end = min(start, first), max(end, last)
        runs.append((start, end))
    return runs


def near_copy(later: np.ndarray, earlier: np.ndarray, share: float) -> bool:
    """Whether two documents have at least ``share`` of all their distinct lines in common, but not all of ``later``."""
    later, earlier = np.unique(later), np.unique(earlier)
    common = len(np.intersect1d(later, earlier, assume_unique=True))
    return common < len(later) and common >= share * (len(later) + len(earlier) - common)


def _extended(pairs: DataFrame, copy_share: float | None) -> DataFrame:
    def runs_of(same_row: bool, later: np.ndarray, earlier: np.ndarray, matches: list[dict]) -> list[tuple[int, int]]:
        if copy_share is not None and not same_row and near_copy(later, earlier, copy_share):
            return []
        return extend(later, earlier, [(place, m["first_place"]) for m in matches for place in m["places"]
                                       if not same_row or place > m["first_place"]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [runs_of(same.as_py(), np.asarray(later.values), np.asarray(earlier.values), matches.as_py())
                    for same, later, earlier, matches in zip(*map(batch.column, ("same_row", "lines", "first_lines", "matches")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([[{"start": s, "end": e} for s, e in x] for x in runs],
                                               pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["row", "runs"])

    return pairs.mapInArrow(scan, StructType([pairs.schema["row"], *StructType.fromDDL(f"runs {_SPAN}")]))


def repeated_runs(docs: DataFrame, match_words: int = MATCH_WORDS, sure_words: int = SURE_WORDS,
                  copy_share: float | None = None) -> DataFrame:
    """``row`` and ``runs``, the [start, end) lines that stand in an earlier place, of the documents
    that have any.  ``docs`` has ``row``, which orders and names the documents, and ``text``.

    With ``copy_share``, runs that a document shares with a near copy of it do not count.

    A document sends each fingerprint once.  First places are a table of their own, so Spark can
    split the documents of a very common fingerprint over several tasks."""
    work_root(docs.sparkSession)
    lined = _lined(docs.select("row", "text"), match_words, sure_words).checkpoint()
    prints = lined.select("row", F.explode(F.arrays_zip("prints", "places")).alias("p")).select(
        F.col("p.prints").alias("print"), "row", F.col("p.places").alias("places"))
    first = (prints.groupBy("print").agg(F.min(F.struct("row", F.col("places")[0].alias("place"))).alias("first"), F.sum(F.size("places")).alias("n"))
             .where("n > 1").select("print", F.col("first.row").alias("first_row"), F.col("first.place").alias("first_place"))).checkpoint()
    pairs = (prints.join(first, "print").where((F.col("row") != F.col("first_row")) | (F.size("places") > 1))
             .groupBy("row", "first_row").agg(F.collect_set(F.struct("places", "first_place")).alias("matches")))
    hashes = lined.select("row", "lines").dropDuplicates(["row"])
    both = pairs.join(hashes.select(F.col("row").alias("first_row"), F.col("lines").alias("first_lines")), "first_row")
    both = both.join(hashes, "row").select("row", (F.col("row") == F.col("first_row")).alias("same_row"), "lines", "first_lines", "matches")
    return _extended(both, copy_share).where(F.size("runs") > 0).groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _without_runs(keyed: DataFrame) -> DataFrame:
    """``doc`` with the lines in ``runs`` cut out of ``text``, and ``cut``, how many there were."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_at_once(batches):
            column = batch.column("text")
            texts, lines, kept, cut = texts_of(column), lines_of(column), column.to_pylist(), []
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                first, end = int(lines.first[i]), int(lines.first[i + 1])
                gone = np.zeros(end - first + 1, dtype=bool)
                for run in runs or []:
                    gone[run["start"]:run["end"]] = True
                cut.append(int(gone.sum()))
                if runs:
                    edges = np.append(lines.starts[first:end], texts.bounds[i + 1])
                    turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                    stays = [texts.bounds[i], *(edges[t] for t in turns), texts.bounds[i + 1]]
                    kept[i] = b"".join(texts.cut(a, b) for a, b in zip(stays[::2], stays[1::2])).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, column.type), pa.array(cut, pa.int32())], names=["doc", "text", "cut"])

    return keyed.mapInArrow(scan, StructType([keyed.schema["doc"], keyed.schema["text"], *StructType.fromDDL("cut int")]))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None, **options) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text_col``.

    Of equal runs the one in the document with the smallest id stays, and in one
    document the first.  ``count_col`` names a column for the number of deleted
    lines.  A document may end up empty.  NULL and empty texts stay as they are.
    Documents without an id come first; rows that repeat id and text count as
    one document and are treated alike.

    With the option ``copy_share``, lines that a document has in common with a near
    copy (which shares at least that part of all their lines) stay, so that a later
    search for near copies still finds the two alike."""
    row = F.struct(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), F.xxhash64(text_col).alias("hash"))
    if dict(docs.dtypes)[id_col] in ("tinyint", "smallint", "int", "bigint"):
        row = F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("name"), F.xxhash64(text_col).alias("hash"))
    # The other columns travel in one struct, where their names cannot clash with those used here.
    others = [c for c in docs.columns if c != text_col]
    keyed = docs.select(row.alias("row"), F.struct(*(F.col(f"`{c}`") for c in others)).alias("doc"), F.col(text_col).alias("text"))
    cut = _without_runs(keyed.join(repeated_runs(keyed.select("row", "text"), **options), "row", "left").drop("row"))
    found = {c: F.col("text") if c == text_col else F.col("doc")[c] for c in docs.columns}
    if count_col:
        found[count_col] = F.col("cut")
    return cut.select(*(column.alias(c) for c, column in found.items()))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier document, or an earlier
    place of its own, holds already, and the number of lines deleted."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_col="deleted_lines")
