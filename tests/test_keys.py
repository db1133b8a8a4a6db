"""Scalar vectors for the key and lenient-number functions, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from feedmerge.functions.keys import lenient_double, lenient_int, loose_key, strict_bigint, title_key, year_key

TITLE = [
    ("x\xb2 \u2167", "x\xb2 \u2177"),
    ("\x00\x1f7 \x1f 8\x00", "7 8"),
    ("_snow_\t\r\n*fall*", "snow fall"),
    ("Red Fox \x85", "red fox "),
    ("Red Fox\u2028", "red fox"),
    ("Red Fox \u2029", "red fox "),
    (None, None),
    ("\tRed\tFox\n", "red fox"),
    ("Red Fox !", "red fox "),
    ("- Red", " red"),
    ("Red-Fox", "redfox"),
    ("Am\xe9lie", "am\xe9lie"),
    ("Amélie", "amelie"),
    ("a\xa0b", "ab"),
    ("a\x0bb", "a b"),
    ("?!", ""),
    ("ΑΘΗΝΑ 2004", "αθηνα 2004"),
    ("東京物語", "東京物語"),
    ("Don’t Look", "dont look"),
]
YEAR = [
    ("(1999)", 1999), ("1999-2001", 1999), ("-1999", 1999), ("03/04/1999", 3), ("19990304", 19990304),
    ("n/a", None), ("99999999999", None), ("FY2019", 2019), ("2019.0", 2019), ("007", 7), ("", None), (None, None),
    ("2147483647", 2147483647), ("2147483648", None),
]
LENIENT_INT = [
    ("71\x85", None), ("71\u2028", None), ("71\n\u2029", None), ("\t71\n", 71), ("71.9", 71), ("-71.9", -71), (".5", 0), ("71%", None), ("1e2", None), ("2147483648", None),
    (" 87 ", 87), ("87.5", 87), ("n/a", None), ("", None), ("8,2", None), ("1,234", None), ("-12", -12),
    ("+5", 5), ("-", None), ("+.", 0), ("5.", 5), ("\x7f42\x7f", 42), ("-2147483648", -2147483648), (None, None),
]
LENIENT_DOUBLE = [
    (" 71 ", 71.0), ("1e2", 100.0), ("1,200", None), ("", None), ("8.20", 8.2), ("8e0", 8.0), ("8,2", None),
    ("n/a", None), ("-0.5", -0.5), (".5", 0.5), ("\t7.5\n", 7.5), ("1e", None), (None, None),
]
BIGINT = [("1234", 1234), (" 1234", None), ("5.5", None), ("-7", -7), ("", None), ("1,234", None), (None, None)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, cases):
    df = spark.createDataFrame([(x,) for x, _ in cases], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "fn,cases",
    [(title_key, TITLE), (year_key, YEAR), (lenient_int, LENIENT_INT), (lenient_double, LENIENT_DOUBLE),
     (strict_bigint, BIGINT)],
    ids=["title_key", "year_key", "lenient_int", "lenient_double", "strict_bigint"],
)
def test_vectors(spark, ansi, fn, cases):
    assert _apply(spark, fn, cases) == [want for _, want in cases]


def test_title_key_is_stable_on_its_output_apart_from_trim(spark):
    outs = _apply(spark, title_key, TITLE)
    again = _apply(spark, title_key, [(o, None) for o in outs])
    for o, a in zip(outs, again):
        if o is not None:
            assert a == o.strip("".join(chr(i) for i in range(0x21)))


def test_loose_key_folds_accents_and_spaces(spark):
    cases = [("am\xe9lie", "amelie"), ("amélie", "amelie"), (" red  fox ", "red fox"), ("", ""), (None, None)]
    assert _apply(spark, loose_key, cases) == [w for _, w in cases]
