from itertools import product

from quayhouse.llm.corpus import words
from tests.llm.made_up import split_words


def test_words_splits_only_on_ascii_whitespace(spark):
    texts = [
        None,
        "",
        *map("".join, product("a😀 \t\n\v\f\r\x00\x1c\x85\xa0\u2028", repeat=3)),
    ]
    actual_df = spark.createDataFrame(
        [(text,) for text in texts], "text STRING"
    ).selectExpr("text", words("text"))
    assert dict(actual_df.collect()) == {text: split_words(text) for text in texts}
