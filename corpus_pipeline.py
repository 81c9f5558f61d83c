"""From raw documents to the tokens of a training corpus.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of source tables.  ``run`` writes every stage's result to a
table in the shared work folder and reads it again, so a lost executor repeats
part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolens.llm.byte_pairs import encode_documents
from petrolens.llm.decontamination import remove_contaminated
from petrolens.llm.near_duplicates import keep_one_of_each
from petrolens.llm.repeated_lines import remove_repeated_lines
from petrolens.llm.toxicity import fit, remove_toxic
from petrolens.llm.vocabulary import vocabulary_bytes
from petrolens.session import new_run_dir
from petrolens.sources.tables import read_table

# Share of lines that near copies have in common.  An edited word changes its whole line, so this
# lies well below the similarity of word sets by which near copies are found.
COPY_SHARE = 0.5


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    return remove_toxic(docs, fit(docs, read_table(spark, source_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus.

    A document of which nothing is left goes; ``n_chars`` follows the text.  What near copies have in
    common stays, or only their few edited lines would be left, which the next stage could not tell
    from documents of their own."""
    deleted = max(["deleted", *docs.columns], key=len) + "_lines"  # no column has this name
    cut = remove_repeated_lines(docs, count_col=deleted, copy_share=COPY_SHARE)
    changed = F.col(f"`{deleted}`") > 0
    cut = cut.where(~(changed & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's id, its token ids, and the text they decode to."""
    return encode_documents(docs, vocabulary_bytes(), with_text=True)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of ``source_dir`` taken through all stages."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
