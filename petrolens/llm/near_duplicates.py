"""Near-duplicate documents by min-max hashing.

A document's set holds its distinct word shingles.  Under every permutation both
the smallest and the largest hash are kept, so a signature takes half as many
hash evaluations as one of minima alone.  Bands of the signature bring similar
documents into one bucket; every link is then confirmed on the full sets.

Equal sets collapse into one class first.  In a bucket, members are compared
with one member chosen at random per bucket, not with each other; since a class
stands in many buckets, it meets many partners.  Pairs of a bucket that are
still in different components after that are compared too, unless their rarest
shingles rule the link out.  So no link that the bands find
is lost, while a large group of copies costs about one comparison per member
and bucket.

With the settings here, two documents at the threshold share no band with a
probability of ``(1 - 0.8 ** ROWS) ** BANDS``, below 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.llm.words import SPACED, Texts, mix, run_hashes, texts_of, whole_groups, words_of
from petrolens.operators.graph import connected_components
from petrolens.session import work_root
from petrolens.sources.tables import read_table

BANDS = 40
ROWS = 6
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
_PIECE = 1024
_BYTES_AT_ONCE = 2 << 20


def _odd_factors(n: int) -> np.ndarray:
    return (mix(np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


_FACTORS = _odd_factors(BANDS * ROWS // 2)


def shingle_sets(texts: Texts, shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle are one shingle."""
    for _, _, part in whole_groups(texts, _BYTES_AT_ONCE):
        words = words_of(part, SPACED)
        runs = run_hashes(words.hashes, shingle)
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - first >= shingle:
                found = np.sort(runs[first:end - shingle + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield run_hashes(words.hashes[first:end], end - first) if end > first else runs[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the min-max signature of a set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(len(_FACTORS), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), _PIECE):
        permuted = np.multiply.outer(_FACTORS, short[k:k + _PIECE])
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    bands = np.concatenate([low, high]).astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """``id``, set size, a 128-bit digest of the set and the band keys of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(texts_of(batch.column("text")), shingle):
                sizes.append(len(shingles))
                digests.append(shingles.sum(dtype=np.uint64).tobytes() + mix(shingles).sum(dtype=np.uint64).tobytes())
                keys.append(band_keys(shingles) if len(shingles) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))],
                names=["id", "n_shingles", "digest", "bands"])

    fields = [StructField("id", docs.schema["id"].dataType),
              *StructType.fromDDL("n_shingles long, digest binary, bands array<long>")]
    return docs.select("id", "text").mapInArrow(sign, StructType(fields))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(shingle_sets(texts_of(batch.column("text_a")), shingle),
                                  shingle_sets(texts_of(batch.column("text_b")), shingle)):
                both = np.sort(np.concatenate([one, other]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    compared = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return compared.select("a", "b", "text_a", "text_b").mapInArrow(confirm, pairs.select("a", "b").schema)


def _shingle_rows(texts: DataFrame, shingle: int) -> DataFrame:
    """A row per document, set and shingle, with the set's size ``n``."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, found in enumerate(shingle_sets(texts_of(batch.column("text")), shingle)):
                same = (pa.repeat(x, len(found)) for x in
                        (batch.column("id")[k], pa.scalar(found.sum(dtype=np.uint64).view(np.int64)), pa.scalar(len(found))))
                yield pa.RecordBatch.from_arrays([*same, pa.array(found.view(np.int64))], names=["a", "set", "n", "shingle"])

    return texts.mapInArrow(spell, StructType([StructField("a", texts.schema["id"].dataType),
                                               *StructType.fromDDL("set long, n long, shingle long")]))


def _uncompared(shared: DataFrame, found: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of documents that share a bucket with another component and may still reach the threshold.

    Every set is put in one order, rare shingles first.  Two sets can only reach
    the threshold if they share a shingle near enough to both starts.  In a
    crowd of documents that are alike, but not alike enough, those are mostly
    shingles of their own, so few pairs remain.  A shingle's commonest component
    is only compared with the others, not with itself."""
    members = shared.select("band", "a").join(found.withColumnRenamed("node", "a"), "a", "left")
    members = members.withColumn("component", F.coalesce("component", "a"))
    mixed = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    members = members.join(mixed.select("band"), "band", "left_semi").select("a", "component").distinct().checkpoint()

    rows = _shingle_rows(texts.join(members.select(F.col("a").alias("id")), "id", "left_semi"), shingle)
    held = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("a", "set").orderBy("held", "shingle"))
    early = (rows.join(held, "shingle").withColumn("place", place)
             .where((100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n")) & (F.col("held") > 1))
             .join(members, "a").select("shingle", "a", "component", "n", "place").checkpoint())
    commonest = (early.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
                 .groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("commonest")))
    others = early.join(commonest, "shingle").where(F.col("component") != F.col("commonest")).select(
        "shingle", *(F.col(c).alias(f"{c}_b") for c in ("a", "component", "n", "place")))
    most_common = 1 + F.least(F.expr("n - place"), F.expr("n_b - place_b"))
    possible = (100 + percent) * most_common >= percent * F.expr("n + n_b")
    pairs = early.join(others, "shingle").where((F.col("component") != F.col("component_b")) & possible)
    return pairs.select(F.least("a", "a_b").alias("a"), F.greatest("a", "a_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when their sets' intersection is at least ``percent``
    percent of their union.  NULL and empty texts have an empty set and no
    links.  Rows that share an id count as one document for links.  Rows
    without an id are not linked, and their component is NULL."""
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(docs, shingle).checkpoint()
    classes = (signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
               .groupBy("digest").agg(F.min("id").alias("class_id")))
    placed = signed.join(classes, "digest", "left").select("id", "n_shingles", "class_id", "bands")

    rows = placed.where(F.col("id") == F.col("class_id")).select(
        F.explode("bands").alias("band"), F.col("id").alias("a"), F.col("n_shingles").cast("int").alias("n_a"))
    chosen = (rows.groupBy("band")
              .agg(F.min(F.struct(F.xxhash64("a", "band"), F.col("a").alias("b"), F.col("n_a").alias("n_b"))).alias("one"),
                   F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("band", "one.b", "one.n_b"))
    shared = rows.join(chosen, "band").checkpoint()
    texts = docs.join(shared.select(F.col("a").alias("id")).distinct(), "id", "left_semi").distinct().checkpoint()

    pairs = (shared.where((F.col("a") != F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
             .select("a", "b").distinct())
    links = _confirmed(pairs, texts, shingle, percent).checkpoint()
    found = connected_components(links, "a", "b").checkpoint()
    more = _confirmed(_uncompared(shared, found, texts, shingle, percent), texts, shingle, percent).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.union(more), "a", "b")

    return placed.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "class_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Rows without an id stay.  Of rows that repeat both id and text, one stays."""
    found = near_duplicates(docs, id_col, text_col, **options)
    copies = found.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    kept = docs.join(copies, id_col, "left_anti").select(*docs.columns)
    repeated = (kept.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col))
    once = kept.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col, text_col])
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).union(once)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike: each
    document's set size, the smallest id of its group, and whether it is that document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"), shingle=2)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
