import csv
import io
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from plantilla.functions.formats import split_csv_line, csv_value
from plantilla.functions.parsing import parse_iso_date, parse_int
from plantilla.functions.text import is_blank, normalize_email, row_digest, words
from tests import helpers

INTEGER_CASES = {
    "12": 12,
    " 12 ": 12,
    "\t+12\r\n": 12,
    "12.9": 12,
    "12.": 12,
    "31.250": 31,
    "-12.9": -12,
    "-.5": 0,
    "000000000000000000012": 12,
    "2147483647.9": 2147483647,
    "-2147483648": -2147483648,
    **dict.fromkeys(
        [
            "2147483648",
            "1e3",
            "1,000",
            "1 000",
            "abc",
            "",
            ".",
            "+",
            "1.2.3",
            "--1",
            "12\xa0",
            "١٢",
            None,
        ]
    ),
}


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        row.result
        for row in df.select("place", expression.alias("result"))
        .orderBy("place")
        .collect()
    ]


def test_parse_int_is_consistent_with_and_without_ansi_mode(spark):
    for ansi in ("true", "false"):
        with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert evaluate(spark, parse_int("text"), INTEGER_CASES) == list(
                INTEGER_CASES.values()
            )


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid = [
        "2025-02-29",
        "2024-3-7",
        "0000-01-01",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "",
        None,
    ]
    assert evaluate(spark, parse_iso_date("text"), ["2024-02-29", *invalid]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert (
        evaluate(spark, is_blank("text"), [None, "", "  ", "\t", "\xa0", " a"])
        == [True] * 3 + [False] * 3
    )


def test_normalize_email_lowercases_ascii_letters_only(spark):
    assert evaluate(spark, normalize_email("text"), [" ÑANDU@X.Example ", "\tA@b"]) == [
        "Ñandu@x.example",
        "\ta@b",
    ]


def test_words_keep_combining_marks_and_split_on_digits(spark):
    assert evaluate(spark, words("text"), ["¡Ánimo, CAFÉ 3x!", None]) == [
        ["ánimo", "café", "x"],
        [],
    ]


def test_row_digest_distinguishes_null_empty_and_shifted_values(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("", "a"), ("a", None), ("a", ""), ("a", "")],
        "x string, y string",
    )
    assert df.select(row_digest("x", "y")).distinct().count() == 4


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text(',"\\ añ😀', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_lines_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    parsed = evaluate(
        spark,
        transform(split_csv_line(col("text")), csv_value),
        buffer.getvalue().splitlines(),
    )
    assert parsed == [[value or None for value in record] for record in records]


def test_very_long_quoted_field_is_parsed_in_full(spark):
    line = '"' + 'x"",' * 100_000 + '",end'
    assert evaluate(
        spark, transform(split_csv_line(col("text")), csv_value), [line]
    ) == [['x",' * 100_000, "end"]]
