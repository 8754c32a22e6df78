"""Fuzz tests comparing the text parsing functions with the reference parser on randomly generated strings."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, transform

from gazelake.functions import csv_text
from gazelake.functions.numbers import parse_number, parse_whole_number
from tests import plain_csv


def make_random_text_df(
    spark: SparkSession, tokens: list[str], max_tokens: int, *extra_texts: str
) -> DataFrame:
    rng = Random(0)
    texts = {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(30_000)
    }
    return spark.createDataFrame(
        [(text,) for text in (*sorted(texts), *extra_texts)], ["text"]
    )


def test_number_parsing_matches_reference(spark):
    tokens = [
        *"000119..eE+- \t\ndfxp\x00",
        "NaN",
        "Infinity",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    long_numbers = [
        "9" * 308,
        "9" * 309,
        "0" * 400 + "7",
        "7." + "0" * 400,
        "0." + "0" * 400 + "7",
        "1" + "0" * 50 + "e-49",
    ]
    parsed = make_random_text_df(spark, tokens, 6, *long_numbers).select(
        "text", parse_number("text"), parse_whole_number("text")
    )
    for cell, number, integer in parsed.collect():
        assert (number, integer) == (
            plain_csv.number(cell.strip(" \t")),
            plain_csv.whole(cell.strip(" \t")),
        ), repr(cell)


def test_record_and_field_splitting_matches_reference(spark):
    def parse_fields(record):
        return transform(csv_text.split_fields(record), csv_text.unpadded)

    texts = make_random_text_df(spark, [*'a,,""" é\n\r\\', "\r\n"], 10)
    for text, actual in texts.select(
        "text", transform(csv_text.split_records(col("text")), parse_fields)
    ).collect():
        assert actual == plain_csv.records(text), repr(text)


def test_column_name_normalization_matches_reference(spark):
    texts = make_random_text_df(
        spark,
        [
            *"aaB2,,,_ .é",
            "\N{KELVIN SIGN}",
            "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
        ],
        9,
    )
    names = csv_text.suffix_duplicate_names(
        transform(split("text", ","), csv_text.snake_case)
    )
    for text, actual in texts.select("text", names).collect():
        assert actual == plain_csv.clean_names(text.split(",")), repr(text)
