"""Tests for column expressions on edge cases where the obvious Spark built-in behaves differently."""

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gapscout.functions import calendar, measures, text
from tests.support import make_df

NBSP = "\N{NO-BREAK SPACE}"


def evaluate(spark, column, rows, ddl):
    return [row[0] for row in make_df(spark, rows, ddl).select(column).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.pad_postal_code,
            {
                "501": "00501",
                "": "00000",
                "12345-6789": "12345-6789",
                " 501": "0 501",
                None: None,
            },
        ),
        (
            text.is_numeric,
            {
                "1234567": True,
                "12345\n": False,
                "١٢٣٤٥": False,
                " 1234": False,
                "": False,
            },
        ),
        (text.normalize_state, {f"\t qb{NBSP}\n": "QB", "q b": "Q B", None: None}),
        (
            text.normalize_city,
            {
                "Esk .": "ESK ",
                " st.  orva\t": "ST  ORVA",
                "Straße_1": "STRASSE1",
                "...": "",
            },
        ),
        (text.normalize_header, {" AGI Stub ": "agi_stub", "a  b": "a__b"}),
        (
            text.split_categories,
            {"B , A,,B": ["B", "A", "", "B"], f"A{NBSP},\tB": ["A", "B"], None: [""]},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "cases"),
)
def test_text_functions(spark, function, cases):
    assert evaluate(
        spark, function(F.col("x")), [(value,) for value in cases], "x string"
    ) == list(cases.values())


def test_text_fast_paths_match_python_on_random_input(spark):
    rng = random.Random(0)
    tokens = [
        "Food",
        "a.b",
        "(é)",
        ",",
        ", ",
        ", ",
        " ",
        "\t",
        "\n",
        NBSP,
        "\N{IDEOGRAPHIC SPACE}",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(5000)]
    labels = ["Food", "Food Food", "a.b", "a?b", "(é)", "", " Food", "Food, Food"]
    label_flags_col = F.array(*(text.has_label("x", [label]) for label in labels))
    result_col = F.struct(
        text.split_categories("x"), label_flags_col, text.normalize_city("x")
    )
    for raw_text, (items, label_flags, city) in zip(
        texts, evaluate(spark, result_col, zip(texts), "x string")
    ):
        assert items == [item.strip() for item in raw_text.split(",")]
        assert label_flags == [label in items for label in labels]
        assert city == raw_text.strip().upper().translate(str.maketrans("", "", ".,()"))


def test_slug_skips_null_labels_and_keeps_other_punctuation(spark):
    rows = [(["Beauty & Spas", None, "Wine Bars"],), (["R&B/Soul"],), ([],), (None,)]
    slugs = evaluate(spark, text.group_slug("labels"), rows, "labels array<string>")
    assert slugs == ["beauty_spas_wine_bars", "r&b/soul", "", ""]


def test_business_success_is_null_for_invalid_rating_or_review_count(spark):
    rows = [(4.0, 9), (7.0, 0), (None, 9), (math.nan, 9), (-math.inf, 9), (4.0, -1)]
    success = evaluate(
        spark, measures.business_success(), rows, "stars double, review_count bigint"
    )
    assert success == [pytest.approx(4 * math.log(10)), 0, None, None, None, None]


def test_division_by_zero_does_not_raise(spark):
    rows = [(30.0, 40.0), (30.0, 0.0), (30.0, -10.0)]
    ddl = "amount double, people double"
    assert evaluate(spark, measures.marriage_rate("amount", "people"), rows, ddl) == [
        1.5,
        None,
        -6,
    ]
    assert evaluate(spark, measures.per_capita("amount", "people"), rows, ddl) == [
        0.75,
        0,
        0,
    ]


def test_min_max_scale_returns_zero_when_min_equals_max(spark):
    rows = [(3.0, 2.0, 6.0), (8.0, 2.0, 6.0), (2.0, 2.0, 2.0)]
    assert evaluate(
        spark,
        measures.min_max_scale("x", "a", "b"),
        rows,
        "x double, a double, b double",
    ) == [0.25, 1.5, 0]


def test_cosine_similarity_is_zero_for_near_zero_vector(spark):
    vectors_df = make_df(spark, [(3.0, 4.0), (1e-15, 1e-15)], "x double, y double")
    cosine = measures.cosine_similarity(["x", "y"], ["y", "x"], ("norm", "norm"))
    rows = (
        vectors_df.withColumn("norm", measures.length(["x", "y"]))
        .select(cosine)
        .collect()
    )
    assert [row[0] for row in rows] == [24 / 25, 0]


def test_period_starts_use_utc_regardless_of_session_time_zone(spark):
    rows = [
        (datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC),),
        (datetime(2024, 4, 1, tzinfo=UTC),),
    ]
    assert evaluate(spark, calendar.utc_week_start("t"), rows, "t timestamp") == [
        date(2024, 3, 25),
        date(2024, 4, 1),
    ]
    assert evaluate(spark, calendar.utc_month_start("t"), rows, "t timestamp") == [
        date(2024, 3, 1),
        date(2024, 4, 1),
    ]
