"""Phrases whose words keep company more often than chance would have it.

The corpus is read once and kept as numbers of words, in blocks.  Words that are
frequent get numbers of their own, which go back to the blocks through a join.
Phrases of such numbers are counted in each block and added up over all blocks
as counting quotient filters, which are small and lose nothing.  Pairs come
first; longer phrases are counted only where all their pairs can be frequent.
What remains, the frequent phrases, is a plain table that joins score, compare
and rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.llm.counting_filter import Packing, add_up, from_filter, to_filters
from petrolens.llm.distinct_words import pack_numbers, unpack_numbers
from petrolens.llm.words import byte_set, cut_words, spans_of, texts_of, whole_groups
from petrolens.session import new_run_dir
from petrolens.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
NO_LANGUAGE = "und"

_BLOCK_BYTES = 6 << 20
_WORDS_A_SHARE = 2_000_000
_ENTRIES_AT_ONCE = 1_000_000
_MARKS = 1 << 24

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = ~byte_set(*((b, b) for b in _BREAKS))
_WORD_BYTES = byte_set((0x20, 0x20), (0x09, 0x09), *((b, b) for b in _BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _numbered(texts) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All words by number from 1, with a 0 wherever a phrase cannot go on, and the words."""
    texts.data = _LOWER[texts.data]
    starts, ends = spans_of(texts, _WORD_BYTES)
    words = cut_words(texts, starts, ends).dictionary_encode()
    text = np.searchsorted(texts.bounds, starts, side="right")
    piece = np.cumsum(_IS_BREAK[texts.data])[starts] if len(starts) else starts
    new = np.flatnonzero((np.diff(piece) != 0) | (np.diff(text) != 0)) + 1
    return np.insert(np.asarray(words.indices).astype(np.int64) + 1, new, 0), words


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts of one language: the places' words by number, and the distinct words with their counts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                column = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                for _, _, part in whole_groups(texts_of(column), _BLOCK_BYTES):
                    places, words = _numbered(part)
                    counts = np.bincount(places, minlength=len(words.dictionary) + 1)[1:]
                    yield pa.RecordBatch.from_pylist([{
                        "block": block, "lang": lang.as_py(), "n_words": int(counts.sum()), "places": pack_numbers(places),
                        "words": words.dictionary.cast(pa.string()).to_pylist(), "counts": counts.tolist()}], schema)
                    block += 1

    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("places", pa.binary()),
                        ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
    return docs.mapInArrow(read, "block long, lang string, n_words long, places binary, words array<string>, counts array<long>")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _frequent_words(blocks: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """``lang``, ``word``, ``id`` and ``f`` of frequent words, and the bits that ids take.

    Ids count on over the partitions of the table, so no task numbers all words."""
    counted = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    counted = counted.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")).where(F.col("f") >= min_count)
    stored = _stored(counted.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
    part, row = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    parts, rows = (x or 0 for x in stored.agg(F.max(part) + 1, F.max(row) + 1).first())
    return stored.select("lang", "word", (row * parts + part + 1).alias("id"), "f"), max(1, (parts * rows).bit_length())


def _numbered_blocks(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """``lang`` and the ids of all words of each block in order, packed; rare words and breaks are 0."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                places, known = unpack_numbers(batch.column("places")[k].as_py()), batch.column("known")[k].values
                ids = np.zeros(int(places.max()) + 1, np.int64)
                ids[np.asarray(known.field("place")) + 1] = np.asarray(known.field("id"))
                halves = [pack_numbers(half) for half in (ids[places] & 0xFFFFFFFF, ids[places] >> 32)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(k, 1), pa.array([halves], pa.list_(pa.binary()))], names=["lang", "ids"])

    own = blocks.select("block", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"], "left")
    known = own.groupBy("block").agg(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("place", "id"))).alias("known"))
    return blocks.select("block", "lang", "places").join(known, "block").drop("block").mapInArrow(number, "lang string, ids array<binary>")


def _marked(bits: np.ndarray, entries: np.ndarray) -> np.ndarray:
    mark = (entries % np.uint64(_MARKS)).astype(np.int64)
    return (bits[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 > 0


def _marks(pairs: DataFrame) -> np.ndarray:
    """A bit for each value of ``mark``.  Its size is fixed, so it can be sent to every task: pairs
    without a bit are rare, those with one may be frequent."""
    found = pairs.groupBy(F.bitmap_bucket_number(F.col("mark") + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("mark") + 1)).alias("bits")).collect()
    bits = np.zeros(_MARKS // 8, np.uint8)
    for row in found:
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
    return bits


def _phrase_counts(numbered: DataFrame, bits: int, sizes: range, min_count: int, share_bits: int, marks: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``ids``, ``f`` and ``mark`` of every frequent phrase of so many words."""
    packings = {size: Packing(size, bits) for size in sizes}
    shares_of = {size: min(share_bits, packing.width) for size, packing in packings.items()}
    shared = numbered.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, halves in zip(batch.column("lang"), batch.column("ids")):
                low, high = (unpack_numbers(half) for half in halves.as_py())
                ids = low.astype(np.int64) | (high.astype(np.int64) << 32)
                meets = (ids[:-1] > 0) & (ids[1:] > 0)
                if shared.value is not None:
                    at = np.flatnonzero(meets)
                    meets[at] = _marked(shared.value, Packing(2, bits).pack([ids[at], ids[at + 1]])[-1])
                starts = np.flatnonzero(meets)
                for size in range(2, sizes.stop):
                    starts = starts[starts + size - 2 < len(meets)]
                    starts = starts[meets[starts + size - 2]]
                    if size not in sizes:
                        continue
                    entries = packings[size].pack([ids[starts + j] for j in range(size)])
                    filters = to_filters(packings[size], *add_up(entries), shares_of[size])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(filters), pa.string()), pa.array([size] * len(filters), pa.int32()),
                         pa.array(list(filters), pa.int64()), pa.array(list(filters.values()), pa.binary())],
                        names=["lang", "size", "share", "filter"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, held = None, [], 0

        def merged():
            lanes, counts = zip(*waiting)
            return add_up([np.concatenate(lane) for lane in zip(*lanes)], np.concatenate(counts))

        def result():
            lanes, counts = merged()
            often = counts >= min_count
            lanes = [lane[often] for lane in lanes]
            table = np.column_stack(packings[key[1]].unpack(lanes)).astype(np.int64)
            bounds = pa.array(np.arange(len(table) + 1) * key[1], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * len(table), pa.string()), pa.ListArray.from_arrays(bounds, pa.array(table.ravel())),
                 pa.array(counts[often]), pa.array((lanes[-1] % np.uint64(_MARKS)).astype(np.int64))],
                names=["lang", "ids", "f", "mark"])

        for batch in batches:
            for *own, data in zip(*(batch.column(name).to_pylist() for name in ("lang", "size", "share")), batch.column("filter")):
                if own != key:
                    if waiting:
                        yield result()
                    key, waiting, held = own, [], 0
                waiting.append(from_filter(packings[own[1]], data.as_py(), own[2], shares_of[own[1]]))
                held += len(waiting[-1][1])
                if held > _ENTRIES_AT_ONCE:
                    waiting, held = [merged()], 0
        if waiting:
            yield result()

    keys = ["lang", "size", "share"]
    filters = numbered.mapInArrow(count, "lang string, size int, share long, filter binary")
    return filters.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, "lang string, ids array<long>, f long, mark long")


def _named(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``words`` and ``a`` from phrases of ids."""
    each = phrases.select("lang", "ids", "f", F.posexplode("ids").alias("place", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    together = each.groupBy("lang", "ids").agg(F.first("f").alias("a"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w"))
    return together.select("lang", F.col("w.word").alias("words"), "a")


def _phrase(start, length) -> F.Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, out of those that occur ``min_count`` times.

    A phrase stays within the text between two of the marks ``.,;:!?`` and line breaks; ASCII capitals
    count as small letters.  It is scored at its weakest cut: a thousand times how much more often it occurs
    than its two parts would meet by chance, rounded down.  ``a``, ``l`` and ``r`` count the phrase and the
    parts at that cut (the first of equal ones), ``n`` all words of the language.  A phrase that never
    occurs but inside one longer frequent phrase is left out.  Ties in score go to the more frequent, then to
    the first in byte order.  A NULL language is ``und``; NULL and empty texts have no words."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    blocks = _stored(_word_blocks(texts), "word-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    words, bits = _frequent_words(blocks, min_count)
    everything = blocks.agg(F.sum("n_words")).first()[0] or 0
    share_bits = (everything // _WORDS_A_SHARE).bit_length()
    numbered = _stored(_numbered_blocks(blocks, words), "numbered-blocks")
    pairs = _stored(_phrase_counts(numbered, bits, range(2, 3), min_count, share_bits), "frequent-pairs")
    phrases = pairs.union(_phrase_counts(numbered, bits, range(3, longest + 1), min_count, share_bits, _marks(pairs)))
    phrases = _stored(_named(phrases, words).withColumn("phrase", _phrase(1, F.size("words"))), "phrases")

    known = words.select("lang", F.col("word").alias("part"), "f").union(phrases.select("lang", "phrase", "a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": _phrase(1, F.col("k")), "right": _phrase(F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(known.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    # Counts are whole numbers of up to 38 digits here, so the products are exact.
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase's count can only fall as it grows, so longer ones by a single word tell of all longer ones.
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        _phrase(1, F.size("words") - 1), _phrase(2, F.size("words") - 1))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = scored.join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language in all documents whose words most keep each other's company."""
    return collocations(read_table(spark, source_dir, "documents"))
