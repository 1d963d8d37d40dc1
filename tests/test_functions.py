"""Column builders on small made-up rows, including the edges where Spark's obvious call differs."""

from pyspark.sql import functions as F

from riskloom.functions.region import backfilled_region, region_from_location
from riskloom.functions.text import collapse_ws, integer_text, join_present_texts, join_texts, parse_date, parse_number, strip


def _one(spark, expr, rows, schema="s string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_removes_unicode_space(spark):
    got = _one(spark, strip("s"), [(" a ",), ("\x1cb c　",), (None,), (" ",)])
    assert got == ["a", "b c", None, ""]


def test_collapse_ws(spark):
    assert _one(spark, collapse_ws("s"), [(" a \x1c  b  ",)]) == ["a b"]


def test_parse_number_accepts_numerals_only(spark):
    rows = [("2500000",), ("2500000.0",), ("2.500e+06",), ("-83.0",), (" 7 ",), (".5",), ("undisclosed",),
            ("1,200,000",), ("NaN",), ("1e",), ("",), ("yes",), ("1d",), ("Infinity",), (None,)]
    got = _one(spark, parse_number("s"), rows)
    assert got == [2500000.0, 2500000.0, 2500000.0, -83.0, 7.0, 0.5] + [None] * 9


def test_parse_date_formats(spark):
    rows = [("2018-03-01",), ("4/1/2009",), ("04/01/2009",), ("2014-13-45",), ("0000-00-00",), ("bad",),
            ("2014-3-1",), (" 2019-01-01 ",), (None,)]
    got = [str(d) if d else None for d in _one(spark, parse_date("s"), rows)]
    assert got == ["2018-03-01", "2009-04-01", "2009-04-01", None, None, None, None, "2019-01-01", None]


def test_integer_text_truncates(spark):
    got = _one(spark, integer_text(F.col("x")), [(2500000.0,), (-0.9,), (None,), (12.99,)], "x double")
    assert got == ["2500000", "0", "unknown", "12"]


def test_region_from_location(spark):
    rows = [("Austin, TX",), ("Miami FL",), ("Mount Zinnet, co, usa",), ("Berlin",), ("  ",), (None,),
            ("unknown",), ("port avel, ca, usa",), ("Nordhavn",), ("Seattle WA",), ("Boston,MA",)]
    got = _one(spark, region_from_location(F.col("s")), rows)
    assert got == ["southwest", "southeast", "mount zinnet, co, usa", "berlin", "unknown", "unknown", "unknown",
                   "port avel, ca, usa", "nordhavn", "west", "northeast"]


def test_backfill_keeps_given_codes(spark):
    df = spark.createDataFrame([("ca", "Austin, TX"), (None, "Austin, TX"), (" ", None), ("NY", None)],
                               "state string, loc string")
    got = [r[0] for r in df.select(backfilled_region(F.col("state"), F.col("loc"))).collect()]
    assert got == ["ca", "southwest", "unknown", "NY"]


def test_join_texts_variants(spark):
    df = spark.createDataFrame([("a", None, " c  d ")], "x string, y string, z string")
    row = df.select(join_texts(["x", "y", "z"], collapse=True), join_texts(["x", "y", "z"], collapse=False),
                    join_present_texts(["x", "y", "z"])).first()
    assert tuple(row) == ("a c d", "a   c  d", "a  c  d")
