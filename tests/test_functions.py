"""Test column expressions on hand-written values. Malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, transform

from lagline.functions.csv_text import csv_cells, csv_records
from lagline.functions.dates import window_starts_containing
from lagline.functions.json_text import array_objects, is_json_object, json_skeleton
from lagline.functions.numbers import rounded_ratio
from lagline.functions.parsing import compact_date, parse_rounded_integer
from lagline.functions.text import (
    contains_phrase,
    first_entry,
    list_entries,
    sql_literal,
)
from lagline.operators.execution import create_local_df
from tests.brute_force import parse_json


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that an expression over `x` maps each key to its value, with ANSI mode on and off."""

    def assert_expression(expression, expected: dict, dtype: str = "string") -> None:
        df = create_local_df(spark, [(value,) for value in expected], f"x {dtype}")
        assert dict(df.select("x", expression).collect()) == expected

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_expression
    spark.conf.unset("spark.sql.ansi.enabled")


def test_compact_date(check):
    invalid = [None, "", "20190229", "2019-01-05", "2019015", "20190105\n", " 20190105"]
    invalid += ["２０１９０１０５", "00000101", "20191301"]
    valid = {"20200229": date(2020, 2, 29), "15821010": date(1582, 10, 10)}
    check(expr(compact_date("x")), valid | dict.fromkeys(invalid))


def test_parse_rounded_integer(check):
    valid = {"3.0": 3, "2.5": 3, "-2.5": -3, " +07 ": 7, "2.4" + "9" * 50: 2, "-0.4": 0}
    invalid = [None, "", "unk", "10+", "1,200", "1e2", ".5", "1234567890", "\t3", "3\n"]
    check(
        expr(parse_rounded_integer("x")),
        valid | {"999999999.5": 10**9} | dict.fromkeys(invalid),
    )


def test_rounded_ratio_rounds_half_away_from_zero(check):
    expected = {15: "0.2", -15: "-0.2", 14: "0.1", -4: "0.0", None: None}
    check(rounded_ratio(col("x"), lit(100)).cast("string"), expected, "bigint")


def test_window_bounds_are_inclusive(check):
    starts = [date(2021, month, 1) for month in range(1, 8)]
    expected = {date(2021, 6, 30): starts[:6], date(2021, 7, 1): starts[1:], None: []}
    check(window_starts_containing("x", 180), expected, "date")
    check(
        window_starts_containing("x", 3),
        {date(2021, 1, 4): starts[:1], date(2021, 1, 5): []},
        "date",
    )


def test_delimited_list_parsing(check):
    check(
        list_entries("x"),
        {" Kale ;;kale; Œuf dur ": ["kale", "œuf dur"], ";": [], None: None},
    )
    check(first_entry("x"), {" A ;B": " A ", ";B": "", "A": "A"})


def test_contains_phrase_requires_non_letter_boundaries(check):
    expected = {
        "apple": True,
        "pineapple": False,
        "pineapple, apple2": True,
        "éapple": False,
    }
    check(contains_phrase("x", lit("apple")), expected)
    check(
        contains_phrase("x", lit("(a.b)")),
        {"x (a.b)": True, "x(a.b)": False, "(axb)": False},
    )


@pytest.mark.parametrize("text", ["it's", "\\'", "${spark.app.name}", "é😀", "", None])
def test_sql_literal_escapes_special_characters(spark, text):
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text


def test_csv_parsing(check):
    expected = {
        '\N{BYTE ORDER MARK}"a",b\r\n\r\n1,"x\r\ny"\r\n': [["a", "b"], ["1", "x\r\ny"]],
        'a\n\n"say ""hi"", then",\n ': [["a"], ['say "hi", then', ""], [" "]],
        '5" pan,x\ry\n""': [['5" pan', "x\ry"], [""]],
        "\N{BYTE ORDER MARK}": [],
        "": [],
    }
    check(transform(csv_records(col("x")), csv_cells), expected)


def test_random_csv_documents_round_trip(check):
    rng, expected = random.Random(7), {}

    def make_cell() -> str:
        return "".join(rng.choices('a ,"\r\n\\é😀\u2028', k=rng.randrange(5)))

    for _ in range(2000):
        records = [
            [make_cell() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 3))
        ]
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = csv.QUOTE_ALL if line_ending == "\n" else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            records
        )
        expected[buffer.getvalue().removesuffix(rng.choice([line_ending, ""]))] = (
            records
        )
    check(transform(csv_records(col("x")), csv_cells), expected)


def test_truncated_json_array_is_invalid(check):
    document = json.dumps(
        [{"a": 'x"]', "b": [{"c": None}]}, {"a": 12, "closed": True}], indent=1
    )
    check(
        array_objects(col("x")), {document[:end]: None for end in range(len(document))}
    )


def test_array_objects_extracts_only_objects_from_valid_arrays(check):
    invalid = [
        '[{"a": 1}',
        '[{"a": 1}] x',
        "[{'a': 1}]",
        "[],[]",
        "{}",
        "null",
        "[NaN]",
        "",
        None,
    ]
    valid = {'[ {"a": 1}, 2, "{}", "\\u007b}", [{}], null ]': ['{"a":1}'], " [] ": []}
    check(array_objects(col("x")), valid | dict.fromkeys(invalid))


def test_json_wrapper_injection_is_rejected(check):
    payloads = [
        '[{"a":"y"}]],"x":[1',
        '[]],"values":[[]',
        "[]]}",
        '[],["x"]]}',
        '[]],"a":true} [',
    ]
    check(array_objects(col("x")), dict.fromkeys(payloads))
    check(is_json_object(col("x")), {'{"a":1}],"x":[1': False, '{"a":1}': True})


def test_json_validation_matches_strict_parser_on_fuzzed_input(check):
    rng = random.Random(3)
    expected_arrays = {}
    expected_objects = {}
    record = '{"a": "x\\"], 1.5", "b": [1.50, {"c": null}], "d": -2e3, "e": true}'
    tokens = [
        *"[]{},:\"\\ .-+e01x\n\t'",
        "],",
        "]]",
        '"x":',
        ",[",
        "null",
        "1.5",
        "//",
        "\x00",
    ]
    for _ in range(6000):
        text = rng.choice([record, f"[{record}, 1]"])
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([rng.randrange(len(text)), len(text)])
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1]) :]
        expected_arrays[text], expected_objects[text] = (
            parse_json(text, json_type) is not None for json_type in (list, dict)
        )
    assert min(sum(expected_arrays.values()), sum(expected_objects.values())) > 50
    check(array_objects(col("x")).isNotNull(), expected_arrays)
    check(is_json_object(col("x")), expected_objects)


def test_json_skeleton_preserves_keys_and_types(check):
    document = r'{"a1":"x\":","b":[12.5e3,"y"],"c\"":null}'
    check(json_skeleton(col("x")), {document: r'{"a1":"","b":[1,""],"c\"":null}'})
