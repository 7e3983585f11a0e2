"""The column rules, case by case. The damaged texts are made up for the tests."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxreel.functions import dates, numbers, text
from boxreel.functions.probability import (
    correlation_p_value,
    f_p_value,
    t_two_sided_p_value,
    with_t_critical,
)
from boxreel.functions.sql import literal, quoted
from boxreel.runtime import create_small_table
from tests import brute_force

FEB_1 = date(2020, 2, 1)
CASES = {
    text.clean_cell: {
        "a\r\nb": "a  b",
        '"|| x"': "x",
        "| |x": "|x",
        '" |x': "|x",
        '""': None,
        " a b　\x1f": "a b",
        "​NULL": "​NULL",
        "a" + " " * 200_000 + "b": "a" + " " * 200_000 + "b",
    },
    text.drop_dot_runs: {
        "Wait... What": "Wait What",
        "Dr. Q": "Dr. Q",
        "...": None,
        "End ..": "End",
    },
    text.header_to_name: {
        "Release Date": "release_date",
        "Unnamed: 8": "unnamed_8",
        "dateP": "datep",
        "Avg. / Run / per / Théâtre": "avg_run_per_theatre",
        "Editor's Note (draft?)": "editors_note_draft_",
        " a__b$": "_a_b$",
    },
    text.fold_title: {"L'Été 2!": "lete2", "電影 🎬": "電影", "...": "", "İ": "i"},
    text.critic_name: {" By  Zoë O'Neil ": "zoe o'neil", "BYRON": "byron", " ": None},
    text.is_null_token: {
        "": True,
        " nUlL ": True,
        "\\N": True,
        "N/A": False,
        "NULL\n": False,
    },
    numbers.money: {
        "$1,234,567": Decimal("1234567.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "0" * 50 + "7.": Decimal("7.00"),
        "(500)": Decimal("500.00"),
        "1e+06": Decimal("106.00"),
        "$1.5M": Decimal("1.50"),
        "1.234,56": Decimal("1.23"),
        **dict.fromkeys(
            [
                "N/A",
                "NULL",
                " ",
                "-",
                ".",
                "1.2.3",
                "1-2",
                "1" * 13,
                "1" * 60,
                "999999999999.995",
                "٣",
            ]
        ),
    },
    numbers.whole_count: {
        "2433.0": 2433,
        "2,433.5": 2434,
        "2433.495": 2433,
        "-2147483648.4": -(2**31),
        "2147483647.5": None,
        "null": None,
    },
    numbers.integer: {
        " 7 ": 7,
        "+7": 7,
        "09": 9,
        **dict.fromkeys(["", "7.0", "NULL", "7\n", "\t7", "2147483648"]),
    },
    numbers.number: {
        "7.5": 7.5,
        " 1e1": 10.0,
        "-.5": -0.5,
        **dict.fromkeys(["NaN", "inf", "7,5", "8/10", "1e999", "7f"]),
    },
    dates.strict_dmy: {
        "01/02/2020": FEB_1,
        **dict.fromkeys(["1/2/2020", "2020-02-01", "31/02/2020", " 01/02/2020"]),
    },
    dates.tolerant_dmy: {
        " 1/2/2020": FEB_1,
        **dict.fromkeys(["\\N", "null", "2020-02-01", "31/2/2020", "1-2-2020"]),
    },
    dates.month_name: {
        "Feb 1 2020": FEB_1,
        "Feb 01 2020": FEB_1,
        **dict.fromkeys(
            ["Feb 1, 2020", "feb 1 2020", "Foo 1 2020", "Feb 1 2020 ", "Feb 0 2020"]
        ),
    },
    dates.day_first: {
        **dict.fromkeys(
            [
                "01/02/2020",
                "1-2-2020",
                " 2020-2-1 ",
                "2020-02-01T23:59:59",
                " Feb 1 2020",
            ],
            FEB_1,
        ),
        "10/10/1582": date(1582, 10, 10),
        "29/2/2000": date(2000, 2, 29),
        **dict.fromkeys(
            [
                "soon",
                "2020",
                "1/2/20",
                "1/2-2020",
                "29/2/1900",
                "1/1/0000",
                "2020-02-01 10:00",
                "1/2/2020\n",
            ]
        ),
    },
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_column_function_returns_expected_values(spark, rule):
    expected = {**CASES[rule], None: None}
    actual = (
        create_small_table(spark, zip(expected), "given string")
        .select("given", rule("given").alias("value"))
        .toArrow()
    )
    assert dict(zip(*actual.to_pydict().values())) == expected


def test_parses_month_day_with_separate_year(spark):
    df = create_small_table(
        spark,
        [
            ("February 1", "2020"),
            ("Feb. 1st", " 2020"),
            ("February 30", "2020"),
            ("May 2", None),
        ],
        "d string, y string",
    )
    assert [row[0] for row in df.select(dates.parse_month_day("d", "y")).collect()] == [
        FEB_1,
        FEB_1,
        None,
        None,
    ]


def test_escapes_sql_identifiers_and_literals(spark):
    special_chars = "it's a \\ `name`.{x}"
    assert spark.range(1).selectExpr(
        f"{literal(special_chars)} AS {quoted(special_chars)}"
    ).first().asDict() == {special_chars: special_chars}


def test_t_p_value_matches_numerical_integration(spark):
    cases = [
        (t, dof) for t in (0.0, 0.01, -1.5, 4.0, 30.0) for dof in (1, 2, 7, 300, 2000)
    ]
    actual = (
        create_small_table(spark, cases, "t double, df bigint")
        .selectExpr(t_two_sided_p_value("t", "df"))
        .collect()
    )
    assert [p for (p,) in actual] == pytest.approx(
        [brute_force.t_two_sided(*case) for case in cases], rel=1e-8, abs=0
    )


def test_p_value_edge_cases(spark):
    expressions = [
        t_two_sided_p_value("1.959963984540054D", "1000000000000"),
        t_two_sided_p_value("1e-9", "1000000000000"),
        t_two_sided_p_value("60D", "100000"),
        t_two_sided_p_value("double(NULL)", "5"),
        f_p_value("3D", "2", "10"),
        f_p_value("300D", "2", "20000000"),
        correlation_p_value("-1D", "1"),
        correlation_p_value("1D", "0"),
    ]
    expected = [
        None if p is None else pytest.approx(p, rel=1e-6, abs=0)
        for p in (0.05, 1, 0, None, 1.6**-5, 1.00003**-1e7, 0, None)
    ]
    assert list(spark.range(1).selectExpr(*expressions).first()) == expected


def test_t_critical_values(spark):
    dof_values = [1, 2, 3, 5, 30, 1000, 1001]
    critical_values_df = with_t_critical(
        create_small_table(spark, zip([*dof_values, 0, None]), "df bigint"), "df", 0.95
    )
    actual = [
        row[0] for row in critical_values_df.select(F.col("t_critical")).collect()
    ]
    assert actual == [
        *(pytest.approx(brute_force.t_critical(dof), rel=1e-9) for dof in dof_values),
        None,
        None,
    ]


def test_f_p_value_is_continuous_at_approximation_threshold(spark):
    cases_df = create_small_table(
        spark,
        [(f, k) for f in (0.01, 1.0, 4.0, 30.0) for k in (1, 2, 9)],
        "f double, k int",
    )
    p_values_df = cases_df.selectExpr(
        *(f_p_value("f", "k", dof) for dof in ("9999999", "1e7"))
    )
    for below, above in p_values_df.collect():
        assert below == pytest.approx(above, rel=1e-6, abs=0)


def test_t_critical_is_accurate_on_both_sides_of_refinement_threshold(spark):
    critical_values_df = with_t_critical(
        create_small_table(spark, [(1000,), (1001,)], "df int"), "df", 0.95
    )
    for dof, critical_value in critical_values_df.collect():
        assert critical_value == pytest.approx(brute_force.t_critical(dof), rel=1e-9)
