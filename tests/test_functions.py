from datetime import date, datetime
from fractions import Fraction

import pyarrow as pa

from matchdesk.functions.arithmetic import (
    mean_to_one_decimal,
    percentage,
    round_score,
    max_normalized_score,
)
from matchdesk.functions.text import (
    agent_name,
    exceeds_limits,
    normalize_text,
    collapse_spaces,
)
from matchdesk.functions.times import (
    hour_start,
    timestamp_ntz_literal,
    month_start,
    quarter_start,
)
from tests.by_hand import round_half_up


def evaluate(spark, expression, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_rate_and_score_rounding_matches_exact_fractions(spark):
    numerators, denominators = zip(
        *(
            (numerator, denominator)
            for denominator in range(1, 321)
            for numerator in range(denominator + 1)
        )
    )
    expected = [
        float(round_half_up(Fraction(100 * numerator, denominator)))
        for numerator, denominator in zip(numerators, denominators)
    ]
    assert (
        evaluate(
            spark, percentage("part", "whole"), part=numerators, whole=denominators
        )
        == expected
    )
    assert (
        evaluate(
            spark,
            round_score("part / whole * 100"),
            part=numerators,
            whole=denominators,
        )
        == expected
    )


def test_percentage_handles_zero_denominator_and_large_counts_without_overflow(spark):
    rates = evaluate(
        spark,
        percentage("part", "whole"),
        part=[0, 23, 23 * 10**12],
        whole=[0, 160, 160 * 10**12],
    )
    assert rates == [0, 14.38, 14.38]


def test_mean_rating_rounds_half_up(spark):
    assert evaluate(
        spark, mean_to_one_decimal("stars", "n"), stars=[87, 13, 0], n=[20, 3, 0]
    ) == [4.4, 4.3, None]


def test_normalized_score_is_null_when_any_maximum_is_zero(spark):
    score = max_normalized_score({"a": 60, "b": 40})
    assert evaluate(spark, score, a=[1, 1], max_a=[2, 2], b=[1, 0], max_b=[4, 0]) == [
        40,
        None,
    ]


def test_agent_name_is_null_when_first_or_last_name_is_null(spark):
    assert evaluate(
        spark,
        agent_name(),
        first_name=["Io", None, "Io"],
        last_name=["Vell", "Vell", None],
    ) == ["Io Vell", None, None]


def test_text_limits_count_code_points_and_trailing_spaces(spark):
    assert evaluate(spark, exceeds_limits({"text": 2}), text=["🚀🚀", "ab ", None]) == [
        False,
        True,
        False,
    ]


def test_normalize_text_only_lowercases_and_strips_accents(spark):
    texts = ["MÁRS", "Ma\u0301rs", " São  Velmir ", "İØß", "", None]
    assert evaluate(spark, normalize_text("text"), text=texts) == [
        "mars",
        "mars",
        " sao  velmir ",
        "iøß",
        "",
        None,
    ]
    assert evaluate(
        spark, collapse_spaces(normalize_text("text")), text=["  A  b\t "]
    ) == ["a b\t"]


def test_timestamp_ntz_functions_ignore_session_timezone(spark):
    dst_gap_time = datetime(2081, 3, 9, 2, 30, 15)
    times_df = spark.range(1).select(timestamp_ntz_literal(dst_gap_time).alias("time"))
    row = times_df.select(
        "time", hour_start("time"), month_start("time"), quarter_start("time")
    ).first()
    assert tuple(row) == (
        dst_gap_time,
        datetime(2081, 3, 9, 2),
        date(2081, 3, 1),
        date(2081, 1, 1),
    )
