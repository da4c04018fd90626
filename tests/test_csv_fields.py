"""Tests for CSV field splitting and parsing against a Python reference, using synthetic input."""

import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from probewatch.functions import csv_fields
from tests.support.rows import create_df, collect_tuples


def evaluate_expression(spark, expression, texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(
        collect_tuples(df.select("text", expression(col("text")).alias("result")))
    )


def generate_random_texts(alphabet, max_length):
    rng = Random(11)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(4000)
    }


def reference_split_fields(line):
    fields = [""]
    for index, character in enumerate(line):
        if character == "," and line.count('"', 0, index) % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    unquoted = (f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields)
    return [field.strip(" ") or None for field in unquoted]


def reference_parse_decimal(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_split_fields_matches_reference(spark):
    lines = generate_random_texts('a,,"" \té', 12) | {'"a",' * 5000, '"' * 20_001}
    actual = evaluate_expression(spark, csv_fields.split_fields, lines)
    assert actual == {line: reference_split_fields(line) for line in lines}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_decimal_uses_exact_half_up_rounding(new_session, ansi):
    spark = new_session({"spark.sql.ansi.enabled": ansi})
    texts = generate_random_texts("0014599..eE+-", 7) | {
        "2.675",
        "0e99",
        "1e-999999999",
        "1e999999999",
        "0.00" + "4" + "9" * 60,
        "0" * 60 + "1.005",
        "1" + "0" * 60 + "e-59",
        "0." + "0" * 60 + "15e61",
        "9" * 5000,
        "NaN",
        "1d",
        "0x10",
        "1 ",
        "١٢",
    }
    actual = evaluate_expression(
        spark, lambda text: csv_fields.to_decimal(text, "decimal(5,2)"), texts
    )
    assert actual == {text: reference_parse_decimal(text) for text in texts}


def test_to_bigint_parses_only_valid_64_bit_integers(spark):
    expected = {
        "+7": 7,
        "-0": 0,
        "0" * 40 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "1.0", "1e3", "1L", "--1", "\t1"]),
    }
    assert evaluate_expression(spark, csv_fields.to_bigint, expected) == expected


def test_timestamps_default_to_utc_without_explicit_offset(new_session):
    spark = new_session({"spark.sql.session.timeZone": "Europe/Berlin"})
    midnight = datetime(2026, 6, 1, tzinfo=UTC)
    expected = {
        "2026-06-01 00:00:00": midnight,
        "2026-06-01T00:00:00Z": midnight,
        "2026-06-01 02:00:00+02": midnight,
        "2026-05-31 20:30:00.000-03:30": midnight,
        "2026-06-01 00:00:00.5": midnight.replace(microsecond=500_000),
        "2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30, tzinfo=UTC),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "2026-02-29 00:00:00": None,
        "2026-06-01 24:00:00": None,
        "2026-06-01 23:59:60": None,
        "2026-06-01 00:00:00.": None,
        "2026-06-01 00:00:00.1234567": None,
        "2026-06-01 00:00:00+0200": None,
        "2026-06-01 00:00:00+02:60": None,
        "2026-06-01 00:00:00 UTC": None,
        "2026-6-1 0:0:0": None,
        "0000-01-01 00:00:00": None,
        "now": None,
    }
    assert evaluate_expression(spark, csv_fields.to_instant, expected) == expected
