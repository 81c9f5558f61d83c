"""Tokens of a document's sections, counted from one encoding of the whole text.

Encoding sections on their own gives other tokens at their borders than the
document has.  So each text is encoded once, token lengths give every token its
place in the text, and the places are matched with the sections, both in
order.  A token that crosses a border is allocated by a rule:

* ``first``: to the section that holds its first byte;
* ``last``: to the section that holds its last byte;
* ``share``: to both, in proportion to the bytes in each.

Under every rule the counts of a document add up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from petrolens.llm.vocabulary import encode_text, token_bytes, vocabulary_bytes
from petrolens.sources.tables import read_table

SEPARATOR = "\n"
RULES = ("first", "last", "share")


def tokens_before(borders: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens are allocated ahead of each border; ``edges`` are the tokens' borders."""
    if rule == "first":
        return np.searchsorted(edges[:-1], borders).astype(np.float64)
    if rule == "last":
        return np.searchsorted(edges[1:], borders, side="right").astype(np.float64)
    return np.interp(borders, edges, np.arange(len(edges)))


def _section_borders(data: bytes, separator: bytes) -> np.ndarray:
    """Byte places where sections start, and the end of the text.  A separator ends its section."""
    borders, at = [0], data.find(separator)
    while at >= 0:
        borders.append(at + len(separator))
        at = data.find(separator, borders[-1])
    if borders[-1] < len(data):
        borders.append(len(data))
    return np.array(borders)


def section_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                   separator: str = SEPARATOR, rule: str = "first") -> DataFrame:
    """One row per document and section: its number from 0, its [start, end) in characters, and
    ``n_tokens``.

    Sections end with ``separator``.  NULL and empty texts have no sections.
    Rows are read one by one, so repeated rows give repeated results.  An id column with the name of a
    result column is returned as ``id``."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    name = "id" if id_col in ("section", "start", "end", "n_tokens") else id_col
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first = token_bytes(shared.value)
        sizes = np.diff(first)
        for batch in batches:
            owners, sections, starts, ends, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                if not text:
                    continue
                data = text.encode()
                edges = np.append(0, np.cumsum(sizes[encode_text(text, shared.value)]))
                borders = _section_borders(data, separator.encode())
                # A character starts at every byte that does not continue one.
                characters = np.append(0, np.cumsum(np.frombuffer(data, np.int8) >= -64))[borders]
                n = len(borders) - 1
                owners.append(np.full(n, i))
                sections.append(np.arange(n))
                starts.append(characters[:-1])
                ends.append(characters[1:])
                tokens.append(np.diff(tokens_before(borders, edges, rule)))
            if owners:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(sections), pa.int32()),
                     pa.array(np.concatenate(starts), pa.int64()), pa.array(np.concatenate(ends), pa.int64()),
                     pa.array(np.concatenate(tokens), pa.float64())],
                    names=[name, "section", "start", "end", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = StructType.fromDDL("section int, start long, end long, n_tokens double")
    counted = texts.mapInArrow(count, StructType([StructField(name, texts.schema["id"].dataType), *fields]))
    return counted if rule == "share" else counted.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def document_section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens in every line of every document, as the whole document is encoded."""
    return section_tokens(read_table(spark, source_dir, "documents"), vocabulary_bytes())
