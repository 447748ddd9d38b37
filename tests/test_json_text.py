"""Only text that is exactly one JSON value is read."""

from pyspark.sql import functions as F

from skyfold.functions.json_text import json_members, json_value

# Made-up bodies: the first three are JSON, the others only begin like it.
GOOD = ['{"A":"x"}', ' {"A":"x","b":[1,{"c":null}]}\n', '{"A":"y","A":"x"}']
BAD = ["{'A': 'x'}", '{"A":"x"} trailing', '{"A": NaN}', '{"A":"x"}]', '{"A":"x"}}', '{"A":"x"},{"A":"x"}', '{"A":"x"} {}', "", None]


def test_text_after_a_value_and_loose_syntax_are_errors(spark):
    bodies = spark.createDataFrame([(i, text) for i, text in enumerate(GOOD + BAD)], "i int, text string")
    read = bodies.select("i", F.try_variant_get(json_value(F.col("text")), "$.A", "string").alias("value"),
                         json_members(F.col("text"))["A"].alias("member")).orderBy("i").collect()
    want = ["x"] * len(GOOD) + [None] * len(BAD)
    assert [r.value for r in read] == want
    assert [r.member for r in read] == want
