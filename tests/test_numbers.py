import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedside.functions import numbers


def python_text(token: str) -> str:
    value = json.loads(token)
    return repr(value) if isinstance(value, float) else str(value)


def spark_texts(spark, tokens):
    body = json.dumps({"v": None})[:-5] + "[" + ", ".join(tokens) + "]}"
    df = spark.createDataFrame([(body,)], "value string")
    elements = F.try_variant_get(F.parse_json("value"), "$.v", "array<variant>")
    out = df.select(F.transform(elements, numbers.variant_number_text).alias("t")).first()["t"]
    return out


EXAMPLES = [
    "0.5", "1", "-2.25", "1.50", "0.00001", "1e-05", "1E5", "1704196800.25", "1704239999.9999998",
    "300.0", "300", "1.5e16", "0.0001", "0.001234", "1e16", "0.1", "0.30000000000000004",
    "1e22", "1e-7", "1.7976931348623157e308", "1704313013.414404", "123.456e-10", "-0.000123",
]


def test_examples_match_python(spark):
    got = spark_texts(spark, EXAMPLES)
    assert got == [python_text(t) for t in EXAMPLES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64).filter(lambda x: x != 0 and abs(x) < 1e16 and abs(x) > 1e-300), min_size=1, max_size=40))
def test_random_doubles_match_repr(spark, values):
    tokens = [repr(v) for v in values]
    got = spark_texts(spark, tokens)
    assert got == [python_text(t) for t in tokens]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.decimals(min_value=-5000, max_value=5000, places=4, allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_decimal_tokens_match_repr(spark, values):
    tokens = [format(v, "f") for v in values]
    tokens = [t if "." in t else t + ".0" for t in tokens]
    got = spark_texts(spark, tokens)
    assert got == [python_text(t) for t in tokens]


def test_samples_list_text(spark):
    cases = {
        "[0.5, 1, -2.25]": "[0.5, 1, -2.25]",
        "[1.50, null, 0.00001]": "[1.5, None, 1e-05]",
        "[]": "[]",
        "[1.0]": "[1.0]",
        "[24.0, -9.9, 20.4]": "[24.0, -9.9, 20.4]",
        "[1E5, 7, 1704239999.9999998]": "[100000.0, 7, 1704239999.9999998]",
        "[-0.0, 0.0001, 1e16]": "[-0.0, 0.0001, 1e+16]",
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    tokens = F.from_json(F.concat(F.lit('{"v": '), F.col("b"), F.lit("}")), "struct<v: array<string>>")["v"]
    got = {r.b: r.t for r in df.select("b", numbers.samples_text(tokens).alias("t")).collect()}
    assert got == cases


def test_listed_samples_print_as_python_does(spark):
    lists = [
        "[0.5, 1, -2.25]", "[1.50, null, 0.00001]", "[]", "[null]", "[null, null]", "[24.0,-9.9, 20.4]", "[1e-99, -1.25E-12, 1E10, 5e-300]",
        "[1E5, 7, 1704239999.9999998]", "[-0.0, 0.0001, 1e16, 1e22]", "[1e400, -1e400, 2]", "[123456789012345678901, 0.1]",
        "[2.2250738585072014e-308, 123456789012.5e-5, 12345678.9]",
    ]
    df = spark.createDataFrame([(k,) for k in lists], "b string")
    listed = F.from_json(F.concat(F.lit('{"v": '), F.col("b"), F.lit("}")), "struct<v: string>")["v"]
    got = df.select("b", numbers.listed_samples_text(listed).alias("t"), numbers.listed_count(listed).alias("n")).collect()
    assert {r.b: (r.t, r.n) for r in got} == {b: (str(json.loads(b)), len(json.loads(b))) for b in lists}


def test_sixteen_digits_match_python(spark):
    tokens = ["1704313013.414404", "4503599627.370495", "4503599627.370496", "9007199254.740993", "0.4503599627370495", "8.999999999999999", "-1704313013.414404"]
    assert spark_texts(spark, tokens) == [python_text(t) for t in tokens]


def test_integer_tokens_keep_digits(spark):
    tokens = ["0", "-7", "300", "1704196800", "9007199254740993"]
    assert spark_texts(spark, tokens) == tokens
    assert not any(math.isnan(float(t)) for t in tokens)
