"""Tests for scalar expressions against hand-computed values and Python's decimal module."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallbook.catalog import Field
from stallbook.functions import paths, tokens
from stallbook.functions.basics import timestamp_ntz_literal
from stallbook.functions.coercion import coerce, coercion_warning
from stallbook.functions.money import allocate_equally
from stallbook.functions.words import terms

PRICE = Field("x", "decimal(10,2)")
COUNT = Field("x", "int")


def evaluate(spark, expression, inputs):
    """Evaluate the expression over string column `x` and return a dict of input to result."""
    df = spark.createDataFrame([(text,) for text in inputs], "x string").coalesce(1)
    return dict(df.select("x", expression).collect())


def assert_evaluates_to(spark, expression, cases):
    assert evaluate(spark, expression, cases) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_coerce_parses_longest_numeric_prefix(any_mode):
    cases = {
        "": "0",
        "$5": "0",
        "1,299": "1",
        ".5": "0.5",
        "5.": "5",
        "1.2e3": "1200",
        "1e": "1",
    }
    cases |= {
        "  7 USD": "7",
        "\t7": "0",
        "NaN": "0",
        "٣": "0",
        "1.005": "1.01",
        "-1.005": "-1.01",
    }
    assert_evaluates_to(
        any_mode,
        coerce("x", PRICE),
        {x: Decimal(y) for x, y in cases.items()} | {None: None},
    )


def test_coerce_clamps_extreme_numbers(any_mode):
    cases = {
        "2147483647.5": 2**31 - 1,
        "-2147483648.4": -(2**31),
        "-" + "9" * 60: -(2**31),
    }
    cases |= {
        "1e2147483647": 2**31 - 1,
        "1e-999999999": 0,
        "0e99999999999": 0,
        "-2.5": -3,
    }
    assert_evaluates_to(any_mode, coerce("x", COUNT), cases)


NUMBERS = st.from_regex(
    r"-?[0159]{1,10}(\.[0459]{0,30})?(e-?[0-9]{1,2})?", fullmatch=True
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBERS, min_size=60, max_size=60))
def test_prices_and_warnings_match_exact_arithmetic(spark, texts):
    def compute_expected(text):
        max_price = Decimal("99999999.99")
        with localcontext() as context:
            context.prec = 200
            rounded = Decimal(text).quantize(max_price, ROUND_HALF_UP)
        if abs(rounded) > max_price:
            return max_price.copy_sign(rounded), "clamped"
        return rounded, None if rounded == Decimal(text) else "rounded"

    price_and_warning = F.struct(
        coerce("x", PRICE), coercion_warning("x", PRICE, in_key=False)
    )
    assert_evaluates_to(
        spark, price_and_warning, {text: compute_expected(text) for text in texts}
    )


def test_coerce_parses_only_valid_dates_and_timestamps(any_mode):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-6",
        "2025-01-06 24:00:00",
        "2025-01-06\n",
        "",
        None,
    ]
    assert_evaluates_to(
        any_mode,
        coerce("x", Field("x", "timestamp_ntz")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    assert_evaluates_to(
        any_mode,
        coerce("x", Field("x", "date")),
        {"2025-01-06 23:59:59": date(2025, 1, 6)},
    )


def test_coerce_parses_booleans_from_literals_and_numbers(spark):
    cases = {
        "TRUE": True,
        "False": False,
        "2": True,
        "0.4": False,
        "yes": False,
        None: None,
    }
    assert_evaluates_to(spark, coerce("x", Field("x", "boolean")), cases)


def test_coerce_truncates_strings_by_character_without_trimming(spark):
    assert_evaluates_to(
        spark,
        coerce("x", Field("x", "string", 3)),
        {"🎁🎁🎁🎁": "🎁🎁🎁", " a  ": " a "},
    )


def test_strict_coercion_returns_null_for_invalid_input(spark):
    assert_evaluates_to(
        spark,
        coerce("x", PRICE, lenient=False),
        {"": None, "5 USD": None, "5": Decimal(5)},
    )


def test_coercion_warning_returns_first_match(spark):
    cases = {
        None: "defaulted",
        "": "no_number",
        "1.5x": "trailing_text",
        "1e10": "clamped",
    }
    cases |= {"1.5": "rounded", " 1.0": None, "100e-2": None}
    assert_evaluates_to(spark, coercion_warning("x", COUNT, in_key=True), cases)


def test_allocate_equally_rounds_half_away_from_zero(spark):
    halves = {"0.29": "0.15", "2.01": "1.01", "-0.05": "-0.03"}
    cases = {amount: Decimal(half) for amount, half in halves.items()} | {None: None}
    assert_evaluates_to(
        spark, allocate_equally(F.col("x").cast("decimal(20,2)"), F.lit(2)), cases
    )


@pytest.mark.parametrize(
    ("function", "results"),
    [
        (tokens.token_count, [None, 1, 2, 3, 3]),
        (tokens.first_token, [None, "", "", "A", "é"]),
        (tokens.last_token, [None, "", "", "", "é"]),
        (tokens.format_path, [None, "", " > ", "A >  > ", "é > B > é"]),
        (tokens.listed_tokens, [None, [""], [""], ["A", ""], ["é", "B", "é"]]),
        (tokens.named_tokens, [[], [], [], ["A"], ["é", "B"]]),
    ],
)
def test_token_functions(spark, function, results):
    assert_evaluates_to(
        spark, function("x"), dict(zip([None, "", "|", "A||", "é|B|é"], results))
    )


def test_key_tokens_are_deduplicated_after_truncation(spark):
    cases = {
        None: [""],
        "|": [""],
        "A||": ["A", ""],
        "🎁🎁x|🎁🎁y|": ["🎁🎁"],
        "A|\n": ["A", "\n"],
    }
    assert_evaluates_to(spark, tokens.key_tokens("x", 2), cases)


def test_partition_segments_are_parsed_verbatim(spark):
    path = "a=07/plain/b=x%20y=2/a=/f.csv"
    pairs = paths.partition_pairs("x")
    assert_evaluates_to(spark, pairs, {path: [("a", "07"), ("b", "x%20y"), ("a", "")]})
    assert_evaluates_to(
        spark, paths.partition_items(pairs, "key"), {path: ["a", "b", "a"], "f.csv": []}
    )
    assert_evaluates_to(
        spark, paths.partition_items(pairs, "value"), {path: ["07", "x%20y", ""]}
    )
    assert_evaluates_to(
        spark, paths.partition_value(pairs, F.lit("a")), {path: "", "b=1": None}
    )
    assert_evaluates_to(
        spark, paths.has_malformed_segment("x"), {path: True, "a=1/b=2": False}
    )
    with pytest.raises(ValueError, match=re.escape("'key' or 'value'")):
        paths.partition_items(pairs, "both")


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 5)
    assert_evaluates_to(spark, timestamp_ntz_literal(timestamp), {"": timestamp})


def test_terms_tokenizes_scripts_without_spaces(spark):
    cases = {
        "Große TASSE, tasse!": ["große", "tasse"],
        "電子辞": ["電子辞", "電子", "子辞"],
    }
    assert_evaluates_to(spark, terms("x"), cases)
