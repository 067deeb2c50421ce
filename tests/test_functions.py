import math
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plain_python import CSV_HEADER
from tests.support import table
from tradepanel.functions import codes, numbers, text
from tradepanel.schema import TARIFF_FIELDS

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values) -> dict:
    df = table(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def texts(alphabet: str):
    return st.lists(st.text(alphabet, max_size=9), min_size=100, max_size=150)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.trim,
            {"\t a b\xa0": "a b", text.WHITE_SPACE: "", "\x1fa": "\x1fa", None: None},
        ),
        (
            text.text_or_null,
            {
                "010": "010",
                " NA\n": None,
                "NA": None,
                "na": "na",
                "NAN": "NAN",
                "": None,
            },
        ),
        (
            text.text_or_null,
            {text.WHITE_SPACE: None, " é f ": "é f", "a\n": "a", None: None},
        ),
        (
            numbers.to_int,
            {"004": 4, "12.7": 12, "-12.7": -12, "1e3": 1000, "\xa02004\t": 2004},
        ),
        (
            numbers.to_int,
            {"2147483647.9": 2**31 - 1, "2147483648": None, "1e999": None, "x": None},
        ),
        (
            numbers.to_double,
            {"5.": 5, ".5": 0.5, "+1E-3": 0.001, "5\n": 5, "9" * 400: None},
        ),
        (
            numbers.to_double,
            dict.fromkeys(["5f", "5d", "0x1p3", "7,5", "12%", ".", "", "٣", None]),
        ),
        (
            numbers.to_double,
            dict.fromkeys(["NaN", "Inf", "-Infinity", "1e999", "1e", "1 2"]),
        ),
        (
            text.ascii_fold,
            {
                "Côte d’Ivoire": "cote d'ivoire",
                "ÆßŒØĐŁ": "aessoeodl",
                " A中 ": " a ",
                None: None,
            },
        ),
        (
            codes.reporter_from_filename,
            {
                "in/MFN_H2_ROM_2002.CSV": "rom",
                "a_USA_2002_v2.CSV": "2002",
                "_USA__2002.CSV": "usa",
                "drop_1_in/USA_2002.CSV": None,
                "USA_2002.CSV": None,
                "a__b": None,
                None: None,
            },
        ),
        (
            codes.fix_legacy_iso,
            {"rom": "rou", "tmp": "tls", "ser": "srb", "sud": "sdn"},
        ),
        (codes.fix_legacy_iso, {"zar": "cod", "ROM": "ROM", "rou": "rou", None: None}),
    ],
)
def test_known_values(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_ascii_fold_follows_unicode_decomposition_and_is_idempotent(spark):
    def reference_ascii_fold(value: str) -> str:
        transliterated = unicodedata.normalize("NFD", value.lower()).translate(
            translation_table
        )
        return transliterated.encode("ascii", "ignore").decode()

    translation_table = str.maketrans(text.ASCII_TRANSLITERATIONS)
    composed = [
        "".join(map(chr, range(start, start + 64))) for start in range(32, 0xD000, 64)
    ]
    values = composed + [unicodedata.normalize("NFD", value) for value in composed]
    expected = {value: reference_ascii_fold(value) for value in values}
    assert evaluate(spark, text.ascii_fold, values) == expected
    assert (
        evaluate(spark, lambda c: text.ascii_fold(text.ascii_fold(c)), values)
        == expected
    )


@few_large_examples
@given(values=texts("0019.+-eEfd \xa0"))
def test_to_double_accepts_exactly_finite_decimal_numbers(spark, values):
    def parse(value: str) -> float | None:
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert evaluate(spark, numbers.to_double, values) == {
        value: parse(value) for value in values
    }


@few_large_examples
@given(values=texts("aB__/."))
def test_reporter_is_last_token_between_underscores(spark, values):
    def parse_reporter(path: str) -> str | None:
        tokens = [token for token in path.split("/")[-1].split("_")[1:-1] if token]
        return tokens[-1].lower() if tokens else None

    expected = {value: parse_reporter(value) for value in values}
    assert evaluate(spark, codes.reporter_from_filename, values) == expected


@few_large_examples
@given(values=texts("abAB1_ -é"))
def test_snake_case_is_consistent_for_column_names_and_values(spark, values):
    expected = {value: text.snake_case_name(value) for value in values}
    assert evaluate(spark, text.snake_case, values) == expected
    assert all(
        re.fullmatch("([a-z0-9]+(_[a-z0-9]+)*)?", name) for name in expected.values()
    )


def test_csv_headers_normalize_to_field_names():
    assert tuple(map(text.snake_case_name, CSV_HEADER.split(","))) == TARIFF_FIELDS


def test_recode_without_default_returns_null_for_unmapped_values(spark):
    assert evaluate(spark, lambda c: codes.recode(c, {"a": "x"}), "ab") == {
        "a": "x",
        "b": None,
    }
    assert evaluate(spark, lambda c: codes.recode(c, {}), "a") == {"a": None}


def test_fix_legacy_iso_is_callable_from_sql(spark):
    codes.register_sql_functions(spark)
    result_df = spark.sql(
        "SELECT fix_legacy_iso('tmp'), fix_legacy_iso('usa'), fix_legacy_iso(NULL)"
    )
    assert tuple(result_df.first()) == ("tls", "usa", None)
