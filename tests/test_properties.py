"""Cleaning expressions agree with plain-Python versions on generated text.

Each test draws one list of strings and checks it in a single Spark job.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.constants import CARD_DOC_TYPE, HOMOGLYPHS_FROM, HOMOGLYPHS_TO, WHITE_SPACE_CHARS
from ledgerlake.functions import amounts, dates, text

ALPHABET = "abcxyzABCXYZçÇéÉüÜ019 -./'\t " + HOMOGLYPHS_FROM[:5] + HOMOGLYPHS_FROM[-5:]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=40, max_size=80)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = df.select("i", expr(F.col("s")).alias("o")).orderBy("i").collect()
    return [r["o"] for r in got]


def py_title(s):
    out, prev_cased = [], False
    for ch in s:
        cased = ch.isupper() or ch.islower() or ch.istitle()
        out.append((ch.upper() if not prev_cased else ch.lower()) if cased else ch)
        prev_cased = cased
    return "".join(out)


@SETTINGS
@given(values=TEXTS)
def test_title_case(spark, values):
    assert run(spark, values, text.title_case) == [py_title(v) for v in values]
    assert [py_title(v) for v in values] == [v.title() for v in values]


@SETTINGS
@given(values=TEXTS)
def test_strip_and_fold(spark, values):
    assert run(spark, values, text.strip_white_space) == [v.strip(WHITE_SPACE_CHARS) for v in values]
    table = str.maketrans(HOMOGLYPHS_FROM, HOMOGLYPHS_TO)
    assert run(spark, values, text.fold_homoglyphs) == [v.translate(table) for v in values]


NUMBERISH = st.lists(
    st.text(alphabet="0123456789,.- R$eE+nai\t", max_size=10) | st.sampled_from(["R$ 12,50", "-R$ 3", "1 200,5", "1e999", "1.234,56"]),
    min_size=40,
    max_size=80,
)


def py_amount(raw):
    t = raw.strip(WHITE_SPACE_CHARS).replace(",", ".").replace(" ", "").replace("R$", "").strip(WHITE_SPACE_CHARS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@SETTINGS
@given(values=NUMBERISH)
def test_amounts(spark, values):
    assert run(spark, values, amounts.parse_amount) == [py_amount(v) for v in values]


DATES = st.lists(
    st.tuples(
        st.text(alphabet="0123456789-/+x", max_size=12),
        st.text(alphabet="0123456789/x-", max_size=5),
        st.sampled_from([CARD_DOC_TYPE, "conta corrente", "Cartão de Crédito"]),
    ),
    min_size=40,
    max_size=80,
)


def py_int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def py_period(date, inst, doc):
    parts = date.split("-")
    first = parts[0]
    y = py_int(parts[0] if len(first) == 4 else (parts[2] if len(parts) > 2 else None))
    m = py_int(parts[1] if len(parts) > 1 else None)
    if y is None or m is None:
        return None
    offset = 0
    ip = inst.split("/")
    if doc == CARD_DOC_TYPE and len(ip) == 2 and py_int(ip[0]) is not None:
        offset = py_int(ip[0]) - 1
    t = y * 12 + m - 1 + offset
    return f"{t % 12 + 1:02d}-{t // 12}"


@SETTINGS
@given(values=DATES)
def test_settlement_periods(spark, values):
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "i int, d string, k string, t string")
    got = [r["o"] for r in df.select("i", dates.settlement_period(F.col("d"), F.col("k"), F.col("t")).alias("o")).orderBy("i").collect()]
    assert got == [py_period(*v) for v in values]


def test_usual_dates_settle_like_any_other(spark):
    days = ["2024-01-05", "2024-1-5", "05-12-2023", "5-11-2023", "5-1-0007", "2024-00-10", "2024-13-01", "2024-12-31\n", "2024/01/02"]
    values = [(d, k, t) for d in days for k in ("1/1", "2/12", "13/24", "0/5", "01/3", "x") for t in (CARD_DOC_TYPE, "conta corrente")]
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "i int, d string, k string, t string")
    got = [r["o"] for r in df.select("i", dates.settlement_period(F.col("d"), F.col("k"), F.col("t")).alias("o")).orderBy("i").collect()]
    assert got == [py_period(*v) for v in values]
