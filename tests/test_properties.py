"""Property tests: the split rule and strict integers against plain Python definitions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineflow.functions import split_fields, strict_long

_TEXT = st.text(alphabet=st.sampled_from(["a", "Z", "\t", " ", "\r", "é", "中", "Σ", ","]), max_size=12)
_NUMBERS = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.text(alphabet=st.sampled_from(["+", "-", "0", "7", " ", ".", "e", "٣"]), max_size=8),
)


def _split_rule(s):
    if s == "":
        return [""]
    parts = s.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _strict(s):
    if re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII) is None:
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=40))
def test_split_rule(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [_split_rule(s) for s in lines]


@settings(max_examples=25, deadline=None)
@given(st.lists(_NUMBERS, min_size=1, max_size=40))
def test_strict_integers(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "v string")
    got = [r[0] for r in df.select(strict_long(F.col("v"))).collect()]
    assert got == [_strict(s) for s in values]
