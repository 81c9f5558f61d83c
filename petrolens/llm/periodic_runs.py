"""Runs of words that repeat with a period, such as looped boilerplate or stuck generators.

A run is a stretch of words in which words ``q`` apart are the same, several
times over, and which neither neighbour extends.  They are found with a
dictionary of basic factors: for every power of two, all stretches of that many
words are named so that equal names mean equal words.  A name of twice the
length is a pair of names.  Where a stretch comes again after a gap no longer
than itself, the gap is a period; neighbouring places with one gap make up one
run.  Stretches that occur once are left out of all longer lengths, so ordinary
prose costs little more than its single words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.llm.words import SPACED, Texts, cut_words, spans_of, texts_of, whole_groups

AT_LEAST = 24
TIMES = 3
_BYTES_AT_ONCE = 4 << 20


def runs_of(names: np.ndarray, at_least: int = AT_LEAST, times: int = TIMES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``at_least`` words and ``times`` periods (3 or more).

    ``names`` has a number for each word.  A run of period q shows at the one length L with L/2 < q <= L:
    it holds such a stretch and the next period whole, and the stretch cannot come again any sooner,
    or q would not be the smallest period.  So each run is found once, from end to end."""
    if times < 3:
        raise ValueError("runs of fewer than three periods can be too short to show")
    places, size, found = np.arange(len(names)), 1, []
    while len(places):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        gaps = np.zeros(len(places), np.int64)
        gaps[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
        near = (gaps > size // 2) & (gaps <= size)
        at, period = places[near], gaps[near]
        if len(at):
            opening = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0)))
            closing = np.append(opening[1:], len(at)) - 1
            start, period = at[opening], period[opening]
            length = at[closing] - start + size + period
            kept = length >= np.maximum(at_least, times * period)
            found.append((start[kept], length[kept], period[kept]))

        again = np.zeros(len(places), dtype=bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        number = np.empty(len(places), np.int64)
        number[order] = np.append(1, 1 + np.cumsum(~same))
        following = np.zeros(len(places), np.int64)
        behind = np.searchsorted(places, places + size)
        there = np.flatnonzero(behind < len(places))
        there = there[(places[behind[there]] == places[there] + size) & again[behind[there]]]
        following[there] = number[behind[there]]
        going_on = again & (following > 0)
        names = number[going_on] * (len(places) + 1) + following[going_on]
        places, size = places[going_on], 2 * size
    start, length, period = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


@dataclass
class Runs:
    """Some texts with their runs.  ``of[i]`` is the text of run ``i``; its start counts the text's own words."""

    words: pa.Array
    first: np.ndarray
    of: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray

    def collapsed(self) -> pa.StringArray:
        """The texts' words joined by blanks, with the first period of each run alone."""
        begin = self.first[self.of] + self.start
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, begin + self.period, 1)
        np.add.at(change, begin + self.length, -1)
        kept = np.cumsum(change[:-1]) == 0
        bounds = np.append(0, np.cumsum(kept))[self.first]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.words.filter(pa.array(kept)).cast(pa.string()))
        return pc.binary_join(lists, " ")


def text_runs(texts: Texts, at_least: int = AT_LEAST, times: int = TIMES) -> Runs:
    starts, ends = spans_of(texts, SPACED)
    words = cut_words(texts, starts, ends)
    first = np.searchsorted(starts, texts.bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    coded = words.dictionary_encode()
    # Words of different texts have different names, so that no run crosses from one text to the next.
    names = owner * (len(coded.dictionary) + 1) + np.asarray(coded.indices)
    start, length, period = runs_of(names, at_least, times)
    return Runs(words, first, owner[start], start - first[owner[start]], length, period)


def _groups(batch: pa.RecordBatch, text_col: str, at_least: int, times: int) -> Iterator[tuple[int, int, Runs]]:
    for k, end, part in whole_groups(texts_of(batch.column(text_col)), _BYTES_AT_ONCE):
        yield k, end, text_runs(part, at_least, times)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: int = AT_LEAST, times: int = TIMES) -> DataFrame:
    """One row per run: id, and ``run``, a struct of ``start`` (word number from 0), ``length`` and ``period``.

    Words part at ASCII white space.  NULL, empty and short texts have no runs; repeated rows give
    repeated results."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = StructType.fromDDL("start long, length long, period long")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, _, runs in _groups(batch, "text", at_least, times):
                found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (runs.start, runs.length, runs.period)], run.names)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(k + runs.of)), found], names=["id", "run"])

    found = texts.mapInArrow(find, StructType([StructField("id", texts.schema["id"].dataType), StructField("run", run)]))
    return found.select(F.col("id").alias(id_col), "run")


def collapse_runs(docs: DataFrame, text_col: str = "text", at_least: int = AT_LEAST, times: int = TIMES) -> DataFrame:
    """``docs`` with each run cut down to its first period, and the words of changed texts joined by blanks.

    Texts without runs, NULL and empty ones stay as they are, as do all other columns."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(text_col)
            for k, end, runs in _groups(batch, text_col, at_least, times):
                part = batch.slice(k, end - k)
                changed = np.zeros(end - k, dtype=bool)
                changed[runs.of] = True
                text = pc.if_else(pa.array(changed), runs.collapsed(), part.column(at).cast(pa.string()))
                yield part.set_column(at, part.schema.field(at).with_type(pa.string()), text)

    return docs.mapInArrow(collapse, docs.schema)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: int = AT_LEAST, times: int = TIMES) -> DataFrame:
    """One row per document: the number of its runs; ``start``, ``length``, ``period`` and thousandfold
    exponent (length over period, rounded down) of the run with the greatest exponent, the earliest and
    then shortest period winning ties; and SHA-256 digests of the list of runs and of the collapsed text.

    Without runs the four figures are NULL, and the text is the words joined by blanks."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = StructType([StructField("id", texts.schema["id"].dataType), *StructType.fromDDL(
        "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, end, runs in _groups(batch, "text", at_least, times):
                own: list[list[tuple[int, int, int]]] = [[] for _ in range(end - k)]
                for i, *run in zip(*(x.tolist() for x in (runs.of, runs.start, runs.length, runs.period))):
                    own[i].append(tuple(run))
                rows = []
                for found, text in zip(own, runs.collapsed()):
                    best = min(found, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
                    listed = "".join("%d,%d,%d\n" % run for run in found)
                    rows.append((len(found), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                                 hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.as_buffer()).hexdigest()))
                columns = [pa.array(column, pa.int64() if n < 5 else pa.string()) for n, column in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(k, end - k), *columns], names=fields.names)

    return texts.mapInArrow(digest, fields).withColumnRenamed("id", id_col)
