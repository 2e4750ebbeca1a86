import json
import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strataweave.functions import matching
from strataweave.functions.json_text import parse_string_array, parse_string_object
from strataweave.functions.text import composite_key, normalize_name, lower_text
from strataweave.functions.typed_text import matches_type, integer_or_null
from strataweave.operators.fingerprints import with_fingerprint
from strataweave.operators.normalize import ListSplit
from strataweave.plans.films import fingerprint_refined_rows
from strataweave.session import create_local_df
from tests import support
from tests.support import assert_same_rows, run_sql


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_lower_text_is_locale_independent(spark):
    texts = ["DRAMA", "IÉ", "ΟΔΟΣ,İ"]
    locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr_TR"))
    try:
        assert evaluate_expression(spark, lower_text("x"), texts) == [
            text.lower() for text in texts
        ]
    finally:
        locale.setDefault(original_locale)


def test_normalize_name(spark):
    cases = {
        "  Vøl-Çen, Jr. ": "volcenjr",
        "Bré": "bre",
        "किम": "किम",
        " . ": None,
        None: None,
    }
    assert evaluate_expression(spark, normalize_name("x"), cases) == list(
        cases.values()
    )


def test_composite_key_removes_only_spaces(spark):
    keys = evaluate_expression(
        spark, composite_key(F.lit("a 1"), "x"), ["Ana Vel", "Ana\tVel", "", None]
    )
    assert keys == ["a1_AnaVel", "a1_Ana\tVel", "a1_", None]


@pytest.mark.parametrize(
    ("type_name", "fitting", "malformed"),
    [
        (
            "bigint",
            ["0", "-7", "007", "9" * 18],
            ["", "+1", " 1", "1\n", "1.0", "9" * 19, "٣"],
        ),
        ("double", ["7", "-7.50"], ["7.", ".5", "1e3", "7,5", "NaN", "1d"]),
        (
            "date",
            ["2020-02-29", "0001-01-01"],
            ["2019-02-29", "2020-1-1", "2020", "2020-01-01 x"],
        ),
    ],
)
def test_matches_type(spark, type_name, fitting, malformed):
    actual = evaluate_expression(
        spark, matches_type(F.col("x"), type_name), [*fitting, *malformed, None]
    )
    assert actual == [True] * len(fitting) + [False] * len(malformed) + [None]


def test_integer_or_null(spark):
    cases = {" +7 ": 7, "-3": -3, "90 min": None, "\t5": None, "1.0": None, "": None}
    assert evaluate_expression(spark, integer_or_null(F.col("x")), cases) == list(
        cases.values()
    )


def test_json_parsing_is_strict(spark):
    arrays = {
        ' [ "a,b" , "\\u00e9" ] ': ["a,b", "é"],
        "[]": [],
        "[1]": None,
        '["a"] x': None,
    }
    assert evaluate_expression(spark, parse_string_array(F.col("x")), arrays) == list(
        arrays.values()
    )
    objects = {
        '{"a":"1","b":null}': ("1",),
        "{}": (None,),
        '{"a":"1","b":2}': None,
        "null": None,
    }
    assert evaluate_expression(
        spark, parse_string_object(F.col("x"), ["a"]), objects
    ) == list(objects.values())


def test_large_json_array_is_parsed_without_truncation(spark):
    names = ['say "hi"' * 20_000, *map(str, range(100_000))]
    assert evaluate_expression(
        spark, parse_string_array(F.col("x")), [json.dumps(names)]
    ) == [names]


def test_document_predicates_never_return_null(spark):
    texts = ["Plastic", "a Plastic box", "", None]
    for condition, expected in [
        (matching.has_field("x"), [True, True, True, False]),
        (matching.equals("x", "Plastic"), [True, False, False, False]),
        (matching.not_equals("x", ""), [True, True, False, True]),
        (matching.not_equals("x", None), [True, True, True, False]),
        (matching.contains_text("x", "Plastic"), [True, True, False, False]),
        (matching.matches_any("x", "", re.compile("b.x$")), [False, True, True, False]),
    ]:
        assert evaluate_expression(spark, condition, texts) == expected
    arrays = [["a", None], [None], [], None]
    actual = evaluate_expression(
        spark, matching.contains_any("x", "a", "b"), arrays, "array<string>"
    )
    assert actual == [True, False, False, False]


def test_range_predicates_exclude_nan_and_null(spark):
    numbers = [4.0, 5.0, 6.0, float("nan"), None]
    for condition, expected in [
        (matching.less_than("x", 5), [True, False, False, False, False]),
        (matching.at_least("x", 5), [False, True, True, False, False]),
        (matching.greater_than("x", 5), [False, False, True, False, False]),
    ]:
        assert evaluate_expression(spark, condition, numbers, "double") == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text('aÉ ,"[]\\\t'), max_size=30),
    st.booleans(),
    st.booleans(),
)
def test_list_split_matches_python_reference(spark, lists, lower, trim):
    def split_items(text):
        if text is None:
            return [None]
        text = re.sub(r'["\[\]]', "", text.lower() if lower else text)
        return [item.strip(" ") if trim else item for item in text.split(",")]

    df = create_local_df(spark, list(enumerate(lists)), "key int, list string")
    split = ListSplit(["key"], "list", strip='"[]', lower=lower, trim=trim)
    expected = [
        (key, item) for key, text in enumerate(lists) for item in split_items(text)
    ]
    assert_same_rows(split.apply(df), expected)


def test_fingerprints_map_one_to_one_to_distinct_rows(spark, data_dir):
    rows = fingerprint_refined_rows(spark, data_dir).collect()
    credits = run_sql(
        data_dir, "SELECT tconst, nconst, category, job FROM title_principals"
    )
    assert_same_rows([row[:4] for row in rows], credits.to_pylist())
    for row in rows:
        assert list(json.loads(row.row_json).items()) == list(
            zip(credits.column_names, row)
        )
    distinct_count = len({row[:4] for row in rows})
    assert len({row.fingerprint for row in rows}) == len(set(rows)) == distinct_count


def test_fingerprints_have_microsecond_precision_and_ignore_session_time_zone(spark):
    timestamps = [
        (datetime(2020, 1, 1, microsecond=n, tzinfo=timezone.utc),) for n in (1, 2)
    ]
    df = create_local_df(spark, timestamps, "moment timestamp")
    utc_fingerprints = [row.fingerprint for row in with_fingerprint(df).collect()]
    with support.settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert [
            row.fingerprint for row in with_fingerprint(df).collect()
        ] == utc_fingerprints
    assert utc_fingerprints[0] != utc_fingerprints[1]
