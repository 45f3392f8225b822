"""Words that tell domains apart, counted in a text."""

from pyspark.sql import functions as F

from tickerflow.llm.source_mixing import told_words


def test_told_words_are_whole_words_in_any_case(spark):
    texts = ["Bad, bad ÉTÉ; badly", "xbad été2", "", None, "worse-bad", "a\nA"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(told_words(F.col("text"), ["bad", "été", "worse", "a"])).collect()] == [2, 1, 0, 0, 2, 1]
    assert {r[0] for r in rows.select(told_words(F.col("text"), [])).collect()} == {0}
