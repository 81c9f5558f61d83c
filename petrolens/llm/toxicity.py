"""Toxicity of documents, scored by a recurrent network trained on labelled ones.

The network is small, so it is trained on the Spark driver, on a bounded sample of
labelled texts of any length.  Scoring reads every word of every document
in the tasks, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petrolens.llm.recurrent import new_parameters, scores, train
from petrolens.llm.words import texts_of
from petrolens.sources.tables import read_table

TOXIC_SAMPLE = 500
CLEAN_SAMPLE = 1000
STEPS = 280
HELD_OUT_PARTS = 5


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in ``HELD_OUT_PARTS`` by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % HELD_OUT_PARTS == 0


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def fit(docs: DataFrame, labels: DataFrame, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Parameters learned from the labelled documents that are not held out.

    At most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other texts are used, drawn
    by a hash of the id from all labelled documents with a text; the share of toxic
    labels is taken from all labels.  Without texts of both kinds every score equals
    that share."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic").distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    present = known.join(docs.where(F.col("text").isNotNull()).select("doc_id"), "doc_id", "left_semi")
    texts, marks = [], []
    for toxic, wanted in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        drawn = present.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(wanted)
        found = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
                 .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(wanted).select("text").collect())
        texts += [r.text for r in found]
        marks += [toxic] * len(found)
    if len(set(marks)) < 2:
        parameters = new_parameters()
        parameters["out"][:] = 0
        parameters["shift"][:] = _log_odds(share)
        return parameters
    parameters = train(texts, np.array(marks), steps)
    parameters["shift"] += _log_odds(share) - _log_odds(sum(marks) / len(marks))
    return parameters


def with_toxicity(docs: DataFrame, parameters: dict[str, np.ndarray], text_col: str = "text",
                  score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic.

    NULL and empty texts get the score of a text without words.  A column named
    ``score_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(parameters)
    names = [c for c in docs.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(shared.value, texts_of(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, pa.float64())], names=[*names, score_col])

    fields = [*docs.select(*names).schema, *StructType.fromDDL(f"`{score_col}` double")]
    return docs.mapInArrow(score, StructType(fields))


def remove_toxic(docs: DataFrame, parameters: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The documents that are likelier not toxic than toxic, with all their columns."""
    score = max(["toxicity", *docs.columns], key=len) + "_score"  # no column has this name
    return with_toxicity(docs, parameters, text_col, score).where(F.col(f"`{score}`") < 0.5).select(*docs.columns)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of being toxic, the label that follows from it, and whether
    the document was held out of training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, fit(docs, read_table(spark, source_dir, "labels")), score_col="score")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
