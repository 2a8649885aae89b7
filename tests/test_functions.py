"""Unit tests for the column functions."""

import re
import sys
from datetime import date, datetime
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import array, col, expr, lit

from crewscore.functions import dates, delimited, display, maps, scores, text
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(func, input_types: str, cases: dict) -> None:
        column_names = [f"c{i}" for i, _ in enumerate(input_types.split())]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(column_names, input_types.split())
        )
        input_df = create_df(
            spark,
            schema,
            (args if isinstance(args, tuple) else (args,) for args in cases),
        )
        results = [
            row[0] for row in input_df.select(func(*map(col, column_names))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITE_SPACE + separators) == set(
        re.findall(r"\s", "".join(map(chr, range(sys.maxunicode))))
    )


def test_canonical_key(check):
    cases = {
        " 12.0 ": "12",
        "12.0": "12",
        "12.00": "12.00",
        "0012": "0012",
        "1.0.0": "1.0",
        "1 .0": "1 ",
        "~é": "~é",
    }
    check(
        text.canonical_key,
        "string",
        {**cases, "": None, "nan": None, "nan.0": None, "NaN": "NaN", None: None},
    )


def test_normalize_label_trims_only_spaces(check):
    check(
        text.normalize_label,
        "string",
        {" hazard ": "HAZARD", "hazard\t": "HAZARD\t", "café": "CAFÉ", None: None},
    )


def test_clean_cells(check):
    cases = {
        "\xa0OFF\n": "OFF",
        " ": None,
        "nan": None,
        " None ": None,
        "none": "none",
        None: None,
    }
    check(lambda cell: text.clean_cells(array(cell))[0], "string", cases)


def test_layer_number(check):
    cases = {
        "Layer 1": 1,
        "L04": 4,
        "Layer 1-2": 12,
        "Staff": None,
        "2147483647": 2147483647,
        "2147483648": None,
    }
    check(
        text.layer_number,
        "string",
        {
            **cases,
            "9" * 30: None,
            "0" * 30 + "3": 3,
            "\N{ARABIC-INDIC DIGIT ONE}": None,
        },
    )


def test_timestamp_from_parts(check):
    cases = {
        (2024, 2, 29, 23, 59): datetime(2024, 2, 29, 23, 59),
        (2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2, 30),
        (2025, 2, 29, 0, 0): None,
        (2025, 1, 1, 24, 0): None,
        (0, 1, 1, 0, 0): None,
        (2025, 1, None, 0, 0): None,
    }
    check(dates.timestamp_from_parts, "int int int int int", cases)


def test_iso_week_key(check):
    cases = {
        datetime(2021, 1, 3): "2020-W53",
        datetime(2024, 12, 30): "2025-W01",
        datetime(2024, 1, 7, 23, 59): "2024-W01",
        datetime(2024, 1, 8): "2024-W02",
        None: None,
    }
    check(dates.iso_week_key, "timestamp_ntz", cases)


def test_week_start_respects_shift_cutoff(check):
    cases = {
        datetime(2025, 1, 6, 5, 59): date(2024, 12, 30),
        datetime(2025, 1, 6, 6): date(2025, 1, 6),
    }
    check(
        lambda timestamp: dates.week_start(timestamp, cutoff_hours=6),
        "timestamp_ntz",
        cases,
    )


def test_durations_and_batch_ids_ignore_daylight_saving(check):
    check(
        dates.seconds_between,
        "timestamp_ntz timestamp_ntz",
        {(datetime(2024, 3, 10), datetime(2024, 3, 11)): 86400},
    )
    check(
        dates.batch_id_of,
        "timestamp_ntz",
        {datetime(2024, 3, 10, 2, 30, 7, 999): "20240310_023007"},
    )


def test_parse_due_date(check):
    valid_cases = dict.fromkeys(
        ["05-Jan-2025", " 5-JAN-2025 ", "5-jan-2025"], datetime(2025, 1, 5)
    )
    invalid_inputs = [
        "31-Feb-2025",
        "05-Jan-25",
        "2025-01-05",
        "05-Mei-2025",
        "05-Jan-2025\n",
        "005-Jan-2025",
        "",
        None,
    ]
    check(
        dates.parse_due_date, "string", {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_half_up_rounding_is_exact(check):
    numerators = (*range(60), 2300, 10**15 + 1)
    cases = {
        (n, d): floor(Fraction(n, d) + Fraction(1, 2))
        for n in numerators
        for d in range(1, 41)
    }
    check(scores.half_up, "bigint bigint", cases)


def test_capped_achievement(check):
    cases = {(23, 40): 58, (1, 8): 13, (5, 1): 100, (3, 0): 0, (0, 3): 0}
    check(
        lambda actual, target: scores.capped_achievement(actual, target, 100),
        "bigint bigint",
        cases,
    )


def test_parse_percent(check):
    valid_cases = {"75%": 75.0, " 100 % ": 100.0, "%-.5e1%": -5.0, "7.": 7.0}
    invalid_cases = dict.fromkeys(
        ["71,4%", "NaN", "inf", "1e999", "5d", "%", "1 2", None]
    )
    check(display.parse_percent, "string", {**valid_cases, **invalid_cases})


def test_format_percent_rounds_exact_binary_value(check):
    fractional_cases = {
        value: f"{value:.1f}%"
        for value in (hundredths / 100 for hundredths in range(-199, 2000))
        if value % 1
    }
    check(
        display.format_percent,
        "double",
        {
            **fractional_cases,
            75.0: "75%",
            99.96: "100.0%",
            1e20: f"{10**20}%",
            None: "",
        },
    )


def test_achievement_band(check):
    cases = {
        100.0: "#4CAF50",
        99.96: "#FFC107",
        75.0: "#FFC107",
        74.9: "#F44336",
        None: None,
    }
    check(display.achievement_band, "double", cases)


def test_report_timestamp_title_caption_and_slug(check):
    as_of = datetime(2024, 1, 8, 6, 5)
    timestamp_cases = {
        datetime(2024, 12, 1): "MINGGU, 01 DESEMBER 2024 00:00",
        None: None,
    }
    check(display.localized_timestamp, "timestamp_ntz", timestamp_cases)
    update_line = "UPDATE : SENIN, 08 JANUARI 2024 06:05"
    check(
        lambda name: display.report_title(name, as_of, "KPI"),
        "string",
        {"Hr_ga": f"KPI HR_GA\n{update_line}"},
    )
    check(
        lambda name: display.report_caption(name, as_of, "KPI"),
        "string",
        {"hse": f"*KPI HSE*\n*{update_line}*"},
    )
    check(
        lambda name: display.report_slug(name, "KPI"),
        "string",
        {"Mine  Operation": "KPI_Mine__Operation"},
    )


def test_route_dataset(check):
    cases = {
        "OAK_coaching.zip": "oak",
        "soak.zip": "oak",
        "observasi_Coaching.zip": "coaching",
        "x.zip": "finding",
    }
    check(
        delimited.route_dataset, "string", {**cases, "Observations.zip": "observation"}
    )


def test_split_cells(check):
    cases = {
        ("a,,b,", ","): ["a", "", "b", ""],
        ('"a;""b""\n";5" pipe;\\', ";"): ['a;"b"\n', '5" pipe', "\\"],
        ('\t"a"b"\t"open\t', "\t"): ["", 'ab"', "open\t"],
        ('"' + 'x""' * 50_000 + '",1', ","): ['x"' * 50_000, "1"],
    }
    check(delimited.split_cells, "string string", cases)


def test_cell_integer(check):
    invalid_cases = dict.fromkeys(["n/a", "-7", "7.00", "7.5", "1234567890", "", None])
    check(
        delimited.cell_integer,
        "string",
        {"07": 7, "\xa07.0 ": 7, "123456789": 123456789, **invalid_cases},
    )


def test_merge_maps(spark):
    base = expr("map('a', '1', 'b', '2')")
    updates = expr("map('b', NULL, 'c', '3')")
    null_map = lit(None).cast("map<string, string>")
    row = (
        spark.range(1)
        .select(
            maps.merge_maps(base, updates),
            maps.merge_maps(base, null_map),
            maps.merge_maps(null_map, null_map),
        )
        .first()
    )
    assert tuple(row) == ({"a": "1", "b": None, "c": "3"}, {"a": "1", "b": "2"}, None)
