"""The date and number rules against independent Python readings, on random texts."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from petrolens.functions.parsing import parse_feed_date, parse_feed_number

NUMBER_CHARS = "0123456789+-.eEiInNfFtTyY ,\t_x"
DATE_CHARS = "0123456789-/ "
ASCII_SPACE = " \t\n\x0b\f\r"


def python_number(text):
    body = text.strip(ASCII_SPACE)
    if not re.fullmatch(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)", body):
        return None
    return float(body)


def python_date(text):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=NUMBER_CHARS, max_size=10), min_size=1, max_size=300))
def test_number_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_feed_number("v")).collect()]
    for text, value in zip(texts, got):
        want = python_number(text)
        if want is None or value is None:
            assert want is None and value is None, (text, value, want)
        else:
            assert value == want or (math.isinf(value) and value == want), (text, value, want)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet=DATE_CHARS, max_size=11),
    st.builds(lambda y, m, d: f"{y:04d}-{m}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
), min_size=1, max_size=300))
def test_date_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_feed_date("p")).collect()]
    for text, value in zip(texts, got):
        assert value == python_date(text), (text, value)
