"""Finding the country of energy rows that carry no usable code, by the likeness of names.

Comparing every name with every country is out of reach once many regions
report.  Two names within ``k`` edits of each other share a piece: cut the one
into ``k + 1`` pieces, and at least one of them stands unchanged in the other.  So
names are joined on pieces, and only pairs that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolens.functions.parsing import OUTER_SPACE
from petrolens.plans.cleaning import energy_metrics, geogist

MIN_SIMILARITY = 0.8
# Of a longer piece only the first characters are joined on, so a name has few keys per character.
_PIECE_LENGTH = 4


def _name_before(c: str, mark: str) -> Column:
    """The text of ``c`` before the first ``mark``, without outer white space, in lower case."""
    return F.lower(F.regexp_replace(F.substring_index(c, mark, 1), OUTER_SPACE, ""))


def _pieces_to_find(name: str, min_similarity: float) -> Column:
    """The starts of ``k + 1`` pieces of a name, ``k`` being the most edits that leave it alike enough."""
    length = F.length(name)
    # The other name is at most length / min_similarity long, and edits count against the longer one.
    edits = F.floor(length * (1 - min_similarity) / min_similarity + 1e-9)
    cut = lambda i: F.floor(i * length / (edits + 1)).cast("int")
    return F.array_distinct(F.transform(F.sequence(F.lit(0).cast("long"), edits), lambda i: F.substring(
        F.col(name), cut(i) + 1, F.least(cut(i + 1) - cut(i), F.lit(_PIECE_LENGTH)))))


def _pieces_within(name: str) -> Column:
    """All stretches of up to ``_PIECE_LENGTH`` characters of a name, and the empty one."""
    def of_length(n: int) -> Column:
        last = F.length(name) - n + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col(name), i, F.lit(n)))).otherwise(F.array())

    return F.array_distinct(F.concat(F.array(F.lit("")), *(of_length(n) for n in range(1, _PIECE_LENGTH + 1))))


def similar_names(names: DataFrame, reference: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """All pairs of a ``name`` and a ``reference_name`` that are at least ``min_similarity`` alike.

    ``distance`` is the least number of characters to insert, delete or replace, and
    ``similarity`` is 1 less its share of the longer name.  Empty and NULL names match
    nothing.  Similarities of 0.5 or less make pieces empty, so every pair is compared."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity lies above 0 and is at most 1")
    sought = names.select("name").where("name <> ''").distinct()
    known = reference.select("reference_name").where("reference_name <> ''").distinct()
    sought = sought.select("name", F.explode(_pieces_within("name")).alias("piece"))
    known = known.select("reference_name", F.explode(_pieces_to_find("reference_name", min_similarity)).alias("piece"))
    longer, shorter = (of(F.length("name"), F.length("reference_name")) for of in (F.greatest, F.least))
    pairs = sought.join(known, "piece").where(1 - (longer - shorter) / longer >= min_similarity).select("name", "reference_name").distinct()
    distance = F.levenshtein("name", "reference_name")
    return (pairs.withColumn("distance", distance).withColumn("similarity", 1 - F.col("distance") / longer)
            .where(F.col("similarity") >= min_similarity))


def country_name_matches(energy: DataFrame, countries: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The most similar countries of every energy ``country`` without a code of the country table.

    A region's name counts up to its first `` - ``, a country's up to its first comma;
    case is ignored, accents are not.  Equally similar countries are all given."""
    codes = countries.select(F.col("alpha_3_code").alias("iso_code")).distinct()
    sought = energy.select("country", "iso_code").distinct().join(codes, "iso_code", "left_anti")
    sought = sought.select("country", _name_before("country", " - ").alias("name")).distinct()
    known = countries.select(F.col("country").alias("geo_country"), "alpha_3_code", _name_before("country", ",").alias("reference_name")).distinct()
    best = Window.partitionBy("name").orderBy(F.desc("similarity"))
    matches = similar_names(sought, known, min_similarity).withColumn("place", F.rank().over(best)).where("place = 1")
    return sought.join(matches, "name").join(known, "reference_name").select(
        "country", "geo_country", "alpha_3_code", "distance", "similarity")


def energy_country_name_matches(spark: SparkSession, source_dir: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The country that energy rows without a matching code most likely belong to, by name."""
    return country_name_matches(energy_metrics(spark, source_dir), geogist(spark, source_dir), min_similarity)
