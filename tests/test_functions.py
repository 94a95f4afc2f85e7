"""Tests for column expressions, using explicit examples and Python reference implementations."""

import base64
import csv
import hmac
import io
import json
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import parse_qsl, urlencode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate, create_df, get_physical_plan
from tillworks.functions import encodings, labels, numbers, text, times
from tillworks.functions.addresses import split_street
from tillworks.functions.signatures import hmac_sha256, check_signature
from tillworks.functions.similarity import partial_match_score

# Each list of values is checked in one Spark job, so a few long lists are more efficient than many short ones.
property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def lists_of(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=40, max_size=60)


def assert_parses(spark, parser, examples: dict, data_type: str = "string") -> None:
    assert (
        dict(
            zip(
                examples,
                evaluate(spark, parser(F.col("value")), examples, data_type),
                strict=True,
            )
        )
        == examples
    )


def test_non_blank_trims_only_unicode_whitespace(spark):
    examples = {
        "\t a b\xa0\n": "a b",
        "\u3000é\u2028": "é",
        "\x1fa\u200b": "\x1fa\u200b",
        " \r\n": None,
        None: None,
    }
    assert_parses(spark, text.non_blank, examples)


@property_test_settings
@given(lists_of(st.text(text.WHITE_SPACE + "aé😀", max_size=6)))
def test_non_blank_matches_python_strip(spark, values):
    assert evaluate(spark, text.non_blank("value"), values) == [
        v.strip(text.WHITE_SPACE) or None for v in values
    ]


def test_exported_text_converts_null_string_to_null(spark):
    assert_parses(
        spark,
        text.exported_text,
        {" null ": None, "NULL": None, "nullity": "nullity", " a ": "a"},
    )


def test_email_key_normalizes_case_and_whitespace(spark):
    assert_parses(
        spark, text.email_key, {" Zoë@Example.COM\n": "zoë@example.com", "\xa0": None}
    )


def test_phone_number_keeps_digits_and_leading_plus(spark):
    examples = {
        "0031 6-1234": "+3161234",
        "(+31) 6": "316",
        " +31+6": "+316",
        "n/a": None,
        "٣": None,
        "+": "+",
    }
    assert_parses(spark, text.phone_number, examples)


@property_test_settings
@given(lists_of(st.text("abÉé '-1\n", max_size=12)))
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, text.title_case("value"), values) == [
        value.title() for value in values
    ]


def test_parses_integers_and_identifiers(spark):
    valid_cases = {" 7 ": 7, "-3": -3, "+0": 0, "9" * 18: int("9" * 18)}
    assert_parses(
        spark,
        numbers.integer,
        valid_cases | dict.fromkeys(["1.0", "1e2", "9" * 19, "٣", "", "1 2", None]),
    )
    assert_parses(spark, numbers.identifier, {"0": None, "00": None, "12": 12})


def test_amounts_round_half_away_from_zero(spark):
    valid_cases = {
        "1e2": "100.00",
        " -4.955\t": "-4.96",
        "0.005": "0.01",
        ".5": "0.50",
        "7.": "7.00",
        "1E-3": "0.00",
    }
    invalid_cases = dict.fromkeys(
        ["1,50", "1e12", "NaN", "Infinity", "0x10", "1d", ".", "", "1e999999999", None]
    )
    assert_parses(
        spark,
        numbers.amount,
        {raw: Decimal(value) for raw, value in valid_cases.items()} | invalid_cases,
    )
    assert_parses(spark, numbers.unit_price, {"29.9900005": Decimal("29.990001")})


def test_sum_amounts_skips_invalid_values(spark):
    sums = evaluate(
        spark,
        numbers.sum_amounts("value"),
        [["0.10", "0.20", "x", None], [], None],
        "array<string>",
    )
    assert sums == [Decimal("0.30"), 0, 0]


def test_percentage_is_exact_and_null_for_zero_denominator(spark):
    df = create_df(
        spark,
        "part bigint, whole bigint",
        [(1, 800), (-1, 800), (2, 3), (1, 0), (None, 1)],
    )
    percentages = [
        row[0]
        for row in df.select(
            numbers.percentage(F.col("part"), F.col("whole"))
        ).collect()
    ]
    assert percentages == [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("66.67"),
        None,
        None,
    ]


def test_timestamp_parsing_drops_offset_and_fractional_seconds(spark):
    expected = datetime(2024, 3, 1, 10)
    valid_inputs = [
        "2024-03-01T10:00:00+02:00",
        "2024-03-01 10:00",
        " 03/01/2024 10:00:00.999Z\n",
        "2024-03-01T10:00Z",
    ]
    invalid_inputs = [
        "2024",
        "2024-3-1",
        "2023-02-29",
        "2024-03-01T24:00",
        "01-03-2024",
        "0000-01-01",
        "now",
        "0",
        None,
    ]
    assert_parses(
        spark,
        times.time,
        dict.fromkeys(valid_inputs, expected) | dict.fromkeys(invalid_inputs),
    )


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    assert_parses(
        spark, times.time, {"2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30)}
    )


def test_parses_up_to_ten_digits_as_epoch_seconds(spark):
    examples = {
        "1700000000": datetime(2023, 11, 14, 22, 13, 20),
        "20240301": datetime(1970, 8, 23, 6, 18, 21),
        "2024-03-01": datetime(2024, 3, 1),
        "17000000000": None,
    }
    assert_parses(spark, times.time_or_epoch, examples)


def test_strict_date_and_time_parsers_reject_invalid_input(spark):
    assert_parses(
        spark,
        times.exact_day,
        {"2024-02-29": date(2024, 2, 29), " 2024-02-29": None, "2025-02-29": None},
    )
    assert_parses(
        spark,
        times.exact_time,
        {"2024-03-05T08:00:00": datetime(2024, 3, 5, 8), "2024-03-05T08:00": None},
    )


def test_previous_month_start_crosses_year_boundary():
    assert times.previous_month_start(date(2025, 1, 31)) == date(2024, 12, 1)


def test_status_label_falls_back_to_raw_status(spark):
    examples = {"on-hold": "Gepauzeerd", "On-Hold": "On-Hold", None: None}
    assert_parses(
        spark,
        lambda status: labels.status_label(status, labels.SUBSCRIPTION_CARD_LABELS),
        examples,
    )


@pytest.mark.parametrize(
    ("lines", "parts"),
    [
        (("Kerkstraat 12", None), ("Kerkstraat", "12", "")),
        (("Kerkstraat 12 A", "2 hoog"), ("Kerkstraat", "12", "A")),
        (("Kerkstraat 12A", "2 hoog"), ("Kerkstraat", "12A", "2 hoog")),
        (("Lange  Laan, 3-5", None), ("Lange Laan", "3-5", "")),
        (("12 A", None), ("", "12", "A")),
        (("Postbus", None), ("Postbus", "", "")),
        ((None, None), ("", "", "")),
    ],
)
def test_splits_address_into_street_number_and_suffix(spark, lines, parts):
    data_type = "struct<address_1 string, address_2 string>"
    assert evaluate(spark, split_street(F.col("value")), [lines], data_type) == [parts]


def test_json_parsing_accepts_only_well_formed_objects(spark):
    def extract_field(value):
        parsed = encodings.parse_json_object(value, "a string, b struct<c string>")
        return F.when(parsed.isNotNull(), F.ifnull(parsed["a"], F.lit("absent")))

    valid_cases = {
        '{"a": 1}': "1",
        ' {"a": "1"} ': "1",
        '{"a": 1, "b": 2}': "1",
        '{"A": 1}': "absent",
        "{}": "absent",
    }
    invalid_cases = dict.fromkeys(
        ['{"a": 1', '{"a": 1} x', '[{"a": 1}]', "{'a': 1}", "null", "<html>", "", None]
    )
    assert_parses(spark, extract_field, valid_cases | invalid_cases)


def test_json_type_mismatch_does_not_affect_other_array_elements(spark):
    parsed = encodings.parse_json_object(
        "value", "lines array<struct<id string, meta array<struct<key string>>>>"
    )
    body = (
        '{"lines": [{"id": 1, "meta": {}}, 7, {"id": "3", "meta": [{"key": "k"}, []]}]}'
    )
    assert evaluate(spark, parsed["lines"], [body]) == [
        [("1", None), None, ("3", [("k",), None])]
    ]


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    parsed = encodings.parse_json_object(
        "value",
        "id string, billing struct<email string>, lines array<struct<name string>>",
    )
    examples = {
        '{"id":7},"x":1': None,
        '{"id":1.0}': ("1.0", None, None),
        '{"id":1.0,"billing":[]}': ("1.0", None, None),
        '{"id":1,"id":2,"lines":[{"name":"a"},7],"billing":{"email":"e"}}': (
            "2",
            ("e",),
            [("a",), None],
        ),
    }
    assert evaluate(spark, parsed, examples) == list(examples.values())


JSON_FRAGMENTS = (
    *"{}[],: ",
    '"a"',
    '"a":1',
    '"whole":true',
    '{"a":[1]}',
    "01",
    "NaN",
    "'a'",
    '"',
)


@property_test_settings
@given(lists_of(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=4).map("".join)))
def test_json_object_validation_matches_python(spark, fragments):
    def is_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    bodies = [
        body
        for part in fragments
        for body in (part, f"{{{part}}}", f'{{"a":1}}{part}', f'{{"a":{part}}}')
    ]
    is_parsed = encodings.parse_json_object("value", "a struct<b string>").isNotNull()
    assert evaluate(spark, is_parsed, bodies) == list(map(is_object, bodies))


@property_test_settings
@given(lists_of(st.lists(st.text('a ,"\né', max_size=4), min_size=2, max_size=5)))
def test_csv_records_round_trip(spark, records):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, encodings.parse_csv_fields("value"), map(to_csv_line, records))
        == records
    )


@property_test_settings
@given(
    lists_of(
        st.lists(
            st.tuples(
                st.sampled_from(["a", "a[b]", "c"]), st.text("x é&=+%", max_size=4)
            ),
            max_size=4,
        )
    )
)
def test_form_parsing_returns_first_value_per_field(spark, forms):
    expected = [
        {name: dict(reversed(pairs)).get(name) for name in ("a", "a[b]")}
        for pairs in forms
    ]
    assert (
        evaluate(
            spark,
            encodings.parse_form_values("value", ["a", "a[b]"]),
            map(urlencode, forms),
        )
        == expected
    )


def test_form_parsing_preserves_invalid_percent_escapes(spark):
    body = "a=100%25+or+5%zz%"
    assert evaluate(spark, encodings.parse_form_values("value", ["a"]), [body]) == [
        dict(parse_qsl(body))
    ]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@property_test_settings
@given(lists_of(st.tuples(st.text("ab😀 ", max_size=7), st.text("ab😀 ", max_size=7))))
def test_partial_match_score_matches_brute_force(spark, pairs):
    def reference_score(pair: tuple[str, str]) -> float:
        short, long = sorted(pair, key=len)
        edits = min(
            edit_distance(short, long[i : i + len(short)])
            for i in range(len(long) - len(short) + 1)
        )
        return 100 * (1 - edits / len(short)) if short else 0

    scores_df = create_df(spark, "one string, other string", pairs).select(
        partial_match_score(F.col("one"), F.col("other"))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        list(map(reference_score, pairs))
    )


# These are dummy keys for testing only.
@pytest.mark.parametrize("secret", ["k", "sleutel-é", "x" * 64, "x" * 65])
def test_hmac_matches_standard_library(spark, secret):
    bodies = ["", "{}", "é😀" * 100]
    expected = [
        hmac.digest(secret.encode(), body.encode(), "sha256") for body in bodies
    ]
    assert (
        evaluate(spark, hmac_sha256(spark, F.col("value"), secret), bodies) == expected
    )


def test_check_signature_requires_exact_match_and_keeps_secret_out_of_plan(spark):
    # This is a dummy key for testing only.
    secret = "made-up-key"
    digest = hmac.digest(secret.encode(), b"", "sha256")
    signature = base64.b64encode(digest).decode()
    df = create_df(
        spark,
        "body string, signature string",
        [(None, signature), ("x", signature), ("", digest.hex()), ("", "")],
    )
    result_df = df.select(
        check_signature(spark, F.col("body"), F.col("signature"), secret)
    )

    assert [row[0] for row in result_df.collect()] == [
        "valid",
        "invalid",
        "invalid",
        "missing",
    ]
    inner_key_hex = bytes(byte ^ 0x36 for byte in secret.encode()).hex().upper()
    assert secret not in get_physical_plan(
        result_df
    ) and inner_key_hex not in get_physical_plan(result_df)
