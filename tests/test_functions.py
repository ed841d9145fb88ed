"""Test column expressions against Python's arithmetic and parsers. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.support import instant
from tillbook.functions.dates import to_utc_ntz
from tillbook.functions.money import percentage, rounded_ratio
from tillbook.functions.parsing import (
    is_well_formed,
    parse_timestamp,
    parse_json_object,
    parse_value,
    quote_json_numbers,
    split_csv_record,
)
from tillbook.functions.text import lower_case, normalise_text


def evaluate(spark, expression, **columns):
    """Evaluate the expression over the given columns and return the values in row order."""
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_parses(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, text=list(expected))))
        == expected
    )


def round_half_up(quotient: Fraction) -> Decimal:
    cents = int(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(f"{'-' if quotient < 0 else ''}{cents}e-2")


def test_ratios_are_rounded_once_from_the_exact_quotient(spark):
    rng = random.Random(1)
    pairs = [
        (123449600, 1000000000),
        (100, 800),
        (-100, 800),
        (100, -800),
        (10**26 + 1, 3),
    ]
    for _ in range(1000):
        divisor = rng.randrange(1, 10 ** rng.randrange(1, 20)) * rng.choice([1, -1])
        near_tie = divisor * (2 * rng.randrange(10**4) + 1) // rng.choice(
            [200, 20_000]
        ) + rng.randrange(-1, 2)
        pairs.append((near_tie, divisor))
    n, d = (
        pa.array([Decimal(f"{cents}e-2") for cents in values], pa.decimal128(38, 2))
        for values in zip(*pairs)
    )

    assert evaluate(spark, rounded_ratio("n", "d"), n=n, d=d) == [
        round_half_up(Fraction(*pair)) for pair in pairs
    ]
    assert evaluate(spark, percentage("n", "d"), n=n, d=d) == [
        round_half_up(100 * Fraction(*pair)) for pair in pairs
    ]


def test_ratio_is_null_for_a_null_operand_or_a_zero_divisor(spark):
    assert (
        evaluate(spark, rounded_ratio("n", "d"), n=[1, None, 1], d=[0, 1, None])
        == [None] * 3
    )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"007": 7, " +1 ": 1, "-2147483648": -(2**31), "0" * 40 + "1": 1},
            [
                "",
                " ",
                "12.0",
                "1e3",
                "2147483648",
                "1\n",
                "\t1",
                "١",
                "1 2",
                "--1",
                "1L",
            ],
        ),
        (
            "decimal(10,2)",
            {
                "10.005": Decimal("10.01"),
                "-10.005": Decimal("-10.01"),
                "1.25E4": 12500,
                ".5": 0.5,
                "5.": 5,
                "0e50": 0,
                "1e-999999999": 0,
                "0.00" + "4" + "9" * 60: 0,
            },
            [
                "nan",
                "Infinity",
                "1,200",
                "1_000",
                ".",
                "1e",
                "99999999.995",
                "1e2147483647",
                "1e99999",
                "0x10",
            ],
        ),
        (
            "date",
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date.min},
            [
                "2025",
                "2025-1-1",
                "2025-02-29",
                "0000-01-01",
                "2025-01-01T00:00",
                "14/03/2025",
            ],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250000)},
            [
                "2025-01-01",
                "2025-01-01 24:00:00",
                "2025-01-01 00:00:60",
                "2025-01-01 00:00:00.",
                "2025-01-01 00:00:00Z",
            ],
        ),
    ],
)
def test_parse_value_accepts_only_documented_formats(
    spark, data_type, readable, unreadable
):
    assert_parses(
        spark, parse_value("text", data_type), readable | dict.fromkeys(unreadable)
    )


def test_parse_timestamp_applies_utc_offset(spark):
    valid = {
        "Mon, 01 Jan 2024 00:02:31 +0100": instant("2023-12-31 23:02:31"),
        "Mon, 29 Feb 2024 00:00:00 -0530": instant("2024-02-29 05:30:00"),
        "2026-12-01T09:01:15.5Z": instant("2026-12-01 09:01:15.5"),
    }
    invalid = [
        "junk",
        "Mon, 30 Feb 2024 00:00:00 +0000",
        "Mon, 01 Jan 2024 00:02:31",
        "2026-12-01 09:01:15Z",
    ]
    assert_parses(spark, parse_timestamp("text"), valid | dict.fromkeys(invalid))


def test_split_csv_record_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\\\n\r🌸', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['",' * 50_000, "", "x"])

    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    actual = evaluate(
        spark,
        split_csv_record("text"),
        text=[to_csv_record(fields) for fields in records],
    )
    assert actual == [[field or None for field in fields] for fields in records]


def test_split_csv_record_returns_null_for_malformed_quoting(spark):
    assert_parses(
        spark,
        split_csv_record("text"),
        dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', "a\nb", '"""']),
    )


def test_json_must_be_exactly_one_strict_object(spark):
    malformed = [
        '{"a": "x"} x',
        '{"a": "x"}{}',
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
        '[{"a": "x"}]',
        '{"a": "x"',
        "",
    ]
    raw_df = spark.createDataFrame(pa.table({"text": [' {"a": "x"}\n', *malformed]}))
    parsed_df = raw_df.withColumn("document", parse_json_object("text", "a string"))
    assert [
        row[0] for row in parsed_df.select(is_well_formed("document")).collect()
    ] == [True] + [False] * len(malformed)


def test_json_numbers_are_quoted_but_not_digits_in_strings(spark):
    expected = {
        r'{"a\": 1": 1500.00000049999999999, "b": [-1e3]}': r'{"a\": 1": "1500.00000049999999999", "b": ["-1e3"]}',
        '{"short": 1.5, "flag": true}': '{"short": "1.5", "flag": true}',
    }
    assert_parses(spark, quote_json_numbers("text"), expected)


def test_text_normalisation(spark):
    assert_parses(
        spark,
        lower_case("text"),
        {text: text.lower() for text in ["IİẸ", "ΟΔΟΣ ΣΟ", "Straße 🌸"]},
    )
    assert_parses(
        spark, normalise_text("text"), {" A \t\n É ": "a é", " \t": None, "a b": "a b"}
    )


def test_to_utc_ntz_ignores_session_time_zone(spark):
    # The second timestamp falls in the ambiguous hour when DST ends in the session time zone.
    times = ["2025-03-09 02:30:00", "2025-11-02 09:30:00.000001"]
    actual = evaluate(spark, to_utc_ntz("at"), at=[instant(time) for time in times])
    assert actual == [datetime.fromisoformat(time) for time in times]
