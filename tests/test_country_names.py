"""Countries found by the likeness of names, against a comparison of all pairs."""

import random

import pytest

from petrolens.plans.cleaning import energy_metrics, geogist
from petrolens.plans.country_names import country_name_matches, energy_country_name_matches, similar_names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("least", [0.3, 0.6, 0.8, 0.9, 1.0])
def test_pairs_equal_those_of_an_all_pairs_comparison(spark, least):
    rng = random.Random(5)
    known = ["".join(rng.choices("abcé", k=rng.randint(1, 14))) for _ in range(40)]
    names = [*known[:5], "", None, "x" * 3000]
    for name in known * 3:  # made-up misspellings
        letters = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choices("abcé", k=rng.randint(0, 1))
        names.append("".join(letters))
    got = similar_names(spark.createDataFrame([(n,) for n in names], "name string"),
                        spark.createDataFrame([(n,) for n in [*known, "", None]], "reference_name string"), least)
    want = {(a, b, _edits(a, b)) for a in set(names) if a and len(a) < 100 for b in set(known)
            if 1 - _edits(a, b) / max(len(a), len(b)) >= least}
    rows = [(r["name"], r["reference_name"], r["distance"]) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_best_countries_of_names_without_a_code(spark):
    energy = spark.createDataFrame(
        [("Brasil", None), ("Brasil", None), ("Bolivia - North Province", "BO-000001"), ("France", "FRA"), ("Atlantis", None), ("CHAD ", "XXX"), (" - ", None)],
        "country string, iso_code string")
    countries = spark.createDataFrame(
        [("Brazil", "BRA"), ("Bolivia, Plurinational State of", "BOL"), ("Bolivia", "BOL"), ("France", "FRA"), ("Chad", "TCD"), ("Chad", "TCD"), ("", "ZZZ")],
        "country string, alpha_3_code string")
    found = country_name_matches(energy, countries).collect()
    assert sorted((r["country"], r["geo_country"], r["alpha_3_code"], r["distance"]) for r in found) == [
        ("Bolivia - North Province", "Bolivia", "BOL", 0),
        ("Bolivia - North Province", "Bolivia, Plurinational State of", "BOL", 0),
        ("Brasil", "Brazil", "BRA", 1),
        ("CHAD ", "Chad", "TCD", 0),
    ]


def test_given_tables_equal_an_all_pairs_comparison(spark, sf_small):
    countries = {(r["country"], r["alpha_3_code"]) for r in geogist(spark, sf_small).collect()}
    codes = {code for _, code in countries}
    sought = {r["country"] for r in energy_metrics(spark, sf_small).select("country", "iso_code").distinct().collect() if r["iso_code"] not in codes - {None}}
    short = {(geo, code): geo.split(",")[0].strip().lower() for geo, code in countries}
    alike = {}

    def matches(name: str) -> list[tuple]:
        pairs = [(1 - _edits(name, b) / max(len(name), len(b)), *key) for key, b in short.items()] if name else []
        best = max((p[0] for p in pairs), default=0)
        return [p[1:] for p in pairs if p[0] == best >= 0.8]

    want = set()
    for country in sought:
        name = country.split(" - ")[0].strip().lower()
        if name not in alike:
            alike[name] = matches(name)
        want |= {(country, *match) for match in alike[name]}
    got = [(r["country"], r["geo_country"], r["alpha_3_code"]) for r in energy_country_name_matches(spark, sf_small).collect()]
    assert want and len(got) == len(want) and set(got) == want
