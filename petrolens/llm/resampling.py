"""Choosing documents that read like good ones, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets.  Their shares in
good texts and in the whole corpus are two generative models; a document's
weight is the logarithm of their ratio over all its words and pairs.  Adding
Gumbel noise and taking the highest sums draws documents without replacement,
with chances in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.llm.words import portions, run_hashes, texts_of, whole_groups, words_of
from petrolens.session import work_root
from petrolens.sources.tables import read_table

BUCKETS = 1 << 16
SMOOTHING = 1.0
_BINS = 4096
_FEW_ROWS = 10_000
_BYTES_AT_ONCE = 4 << 20


Numbers = Iterator[tuple[np.ndarray, np.ndarray]]
"""Buckets of words in order, and the text that each is from, in portions."""


def _numbers(column: pa.Array) -> Numbers:
    for part, text in portions(texts_of(column), _BYTES_AT_ONCE):
        words = words_of(part)
        yield (words.hashes % np.uint64(BUCKETS)).astype("<u2"), np.repeat(text, np.diff(words.first))


def _packed_numbers(column: pa.Array) -> Numbers:
    for k, _, part in whole_groups(texts_of(column), _BYTES_AT_ONCE):
        yield part.data.view("<u2"), np.repeat(k + np.arange(len(part)), np.diff(part.bounds) // 2)


def _features(numbers: Numbers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and pairs, and the text of each, in portions."""
    for words, owner in numbers:
        together = owner[1:] == owner[:-1]
        pairs = run_hashes(words.astype(np.uint64), 2)[together] % np.uint64(BUCKETS)
        yield np.concatenate([words, pairs]).astype(np.int64), np.concatenate([owner, owner[1:][together]])


def word_buckets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``buckets``, the buckets of a text's words in order, two bytes each.

    They are all that a model takes from a text, and far smaller to shuffle.  Very long texts take
    several rows."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, owner in _numbers(batch.column("text")):
                at = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
                bounds = 2 * np.append(at, len(owner)).astype(np.int64)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(words)])
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner[at])), packed.cast(pa.binary())], names=["id", "buckets"])

    fields = StructType([StructField("id", texts.schema["id"].dataType), *StructType.fromDDL("buckets binary")])
    return texts.mapInArrow(number, fields).withColumnRenamed("id", id_col)


def _counts(rows: DataFrame, numbers_of) -> np.ndarray:
    """How often each bucket occurs in all rows.  One row per bucket comes to the Spark driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _ in _features(numbers_of(batch.column(0))):
                total += np.bincount(buckets, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    found = rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    total[[r.bucket for r in found]] = [r.n for r in found]
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share in the target over its share in the raw text."""
    shares = [(counts + SMOOTHING) / (counts.sum() + SMOOTHING * BUCKETS) for counts in (target, raw)]
    return np.log(shares[0]) - np.log(shares[1])


def with_weights(docs: DataFrame, ratios: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``, the sum of ``ratios`` over the text; NULL and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    names = [c for c in docs.columns if c != "log_weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for buckets, owner in _features(_numbers(batch.column(text_col))):
                weights += np.bincount(owner, shared.value[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(weights)], names=[*names, "log_weight"])

    return docs.mapInArrow(weigh, StructType([*docs.select(*names).schema, *StructType.fromDDL("log_weight double")]))


def highest(rows: DataFrame, by: str, n: int, tie_cols: list[str]) -> DataFrame:
    """The ``n`` rows with the highest ``by``, ties by ``tie_cols``, without sorting them all in one task.

    Histograms narrow down the value of the last row; only rows near it are sorted."""
    low, high, total = rows.agg(F.min(by), F.max(by), F.count(F.lit(1))).first()
    if n >= total:
        return rows
    wanted, count = n, total
    while count > _FEW_ROWS and low < high:
        width = (high - low) / _BINS
        place = F.least(F.floor((F.col(by) - low) / width), F.lit(_BINS - 1))
        near = rows.where(F.col(by).between(low, high)).groupBy(place.alias("bin"))
        bins = sorted(near.agg(F.count(F.lit(1)), F.min(by), F.max(by)).collect(), reverse=True)
        for _, count, new_low, new_high in bins:
            if count >= wanted:
                break
            wanted -= count
        if (new_low, new_high) == (low, high):
            break
        low, high = new_low, new_high
    last = rows.where(F.col(by).between(low, high)).orderBy(F.desc(by), *tie_cols).limit(wanted)
    return rows.where(F.col(by) > high).union(last)


def resample(docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 11) -> DataFrame:
    """The share of ``docs`` drawn to read like the target: id, ``log_weight`` and ``draw`` (weight and noise).

    ``target`` holds the ``buckets`` of the target's texts, as ``word_buckets`` gives them.  NULL and empty
    texts have weight 0.  Noise follows from id, text and ``seed``, so a rerun draws the same rows.
    Repeated rows are drawn together, but for one set at the limit."""
    work_root(docs.sparkSession)
    ratios = log_ratios(_counts(target.select("buckets"), _packed_numbers), _counts(docs.select(text_col), _numbers))
    texts = docs.select(id_col, F.col(text_col).alias("_text"), F.xxhash64(id_col, text_col, F.lit(seed)).alias("_hash"))
    chance = (F.pmod(F.col("_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = with_weights(texts, ratios, "_text").select(id_col, "_hash", "log_weight", (F.col("log_weight") - F.log(-F.log(chance))).alias("draw"))
    weighed = weighed.checkpoint()
    return highest(weighed, "draw", round(share * weighed.count()), ["_hash"]).drop("_hash")


def documents_like_good_ones(spark: SparkSession, source_dir: str) -> DataFrame:
    """As large a share of the documents as is labelled good, drawn to read like all those labelled good."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(F.col("quality").isin(0, 1))
    good = labels.where("quality = 1").select("doc_id").distinct()
    share = labels.agg(F.avg("quality")).first()[0]
    # The hint keeps one plan at every size: buckets, not texts, are shuffled to the labels.
    return resample(docs, word_buckets(docs).join(good.hint("merge"), "doc_id"), 1.0 if share is None else share)
