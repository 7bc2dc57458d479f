"""Test column expressions. The malformed timestamps are synthetic."""

import re
from datetime import datetime
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import functions as F

from gridtide.functions.parsing import parse_iso_time, parse_time
from gridtide.functions.times import (
    epoch_micros,
    from_epoch_micros,
    hour_start,
    hours_between,
    time_literal,
)
from gridtide.operators.frames import single_row


def parse_expected_timestamp(text: str, pattern: str) -> datetime | None:
    match = re.fullmatch(pattern, text, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_timestamp_parsing_requires_exact_format(spark):
    """Mutate every pair of positions in a valid timestamp by replacing, deleting or inserting characters."""
    valid_chars = [*"2024-02-10 02:30:01", ""]
    replacements = [*"029 -+:.TZ\t\n\0é", "", "00"]
    candidates = set()
    for (i, j), (a, b) in product(
        combinations(range(len(valid_chars)), 2), product(replacements, repeat=2)
    ):
        candidates.add(
            "".join(
                [*valid_chars[:i], a, *valid_chars[i + 1 : j], b, *valid_chars[j + 1 :]]
            )
        )
    text_col = F.col("text")
    parsed_df = spark.createDataFrame(pa.table({"text": list(candidates)})).select(
        text_col, parse_time(text_col), parse_iso_time(text_col)
    )
    for text, plain_ts, iso_ts in parsed_df.collect():
        assert plain_ts == parse_expected_timestamp(
            text, r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)"
        ), text
        assert iso_ts == parse_expected_timestamp(
            text, r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z?"
        ), text


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap_ts = datetime(2024, 11, 3, 1, 30)
    for ts in (
        dst_gap_ts,
        dst_overlap_ts,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime.max,
    ):
        df = single_row(spark, ts=time_literal(ts))
        actual = df.select(
            from_epoch_micros(epoch_micros("ts")), hour_start("ts")
        ).first()
        assert tuple(actual) == (ts, ts.replace(minute=0, second=0, microsecond=0))
    elapsed_hours = hours_between(
        time_literal(datetime(2024, 3, 10)),
        time_literal(datetime(2024, 3, 10, 4, 0, 18)),
    )
    assert single_row(spark, hours=elapsed_hours).first().hours == 4.01
