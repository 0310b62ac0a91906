"""Fuzz tests comparing timestamp and weather reading parsers with pure Python references."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridetide.functions.wallclock import parse_time
from ridetide.functions.weather import reading
from tests.support import values


def mutate_text(text: str, alphabet: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def apply_column_function(spark, function, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def reference_parse_time(text: str) -> datetime | None:
    text = text.strip(" \t\r\n")
    parts = re.findall("[0-9]+", text)
    digit_mask = re.sub("[0-9]", "9", text)
    if re.fullmatch("99?/99?/9999 99?:99(:99)?", digit_mask):
        parts[:3] = parts[2], parts[0], parts[1]
    elif not re.fullmatch(r"9999-99-99[ T]99:99(:99(\.9+)?)?", digit_mask):
        return None
    parts[6:] = (fraction.ljust(6, "0")[:6] for fraction in parts[6:])
    try:
        return datetime(*map(int, parts))
    except ValueError:
        return None


def reference_parse_reading(text: str) -> float | None:
    try:
        return float(
            "".join(character for character in text if character in "0123456789.-")
        )
    except ValueError:
        return None


def test_time_parser_matches_reference(spark):
    rng = random.Random(1)
    formats = [
        "{0:%Y-%m-%d %H:%M}",
        "{0:%Y-%m-%dT%H:%M:%S.%f}",
        "{0:%m/%d/%Y %H:%M:%S}",
    ]
    formats.append("{0.month}/{0.day}/{0.year} {0.hour}:{0:%M}")
    times = (
        datetime(1500, 1, 1) + timedelta(days=rng.uniform(0, 2e5))
        for _ in range(20_000)
    )
    alphabet = "0123456789 \t\n:./-+TZ\N{ARABIC-INDIC DIGIT ONE}\x00"
    texts = {
        mutate_text(rng.choice(formats).format(time), alphabet, rng) for time in times
    }
    assert apply_column_function(spark, parse_time, texts) == {
        text: reference_parse_time(text) for text in texts
    }


def test_reading_parser_matches_reference(spark):
    rng = random.Random(2)
    numbers = (f"{rng.uniform(-99, 99):.{rng.randrange(3)}f}" for _ in range(5_000))
    texts = {mutate_text(number, "0.-+e dsV,\N{MINUS SIGN}", rng) for number in numbers}
    assert apply_column_function(spark, reading, texts) == {
        text: reference_parse_reading(text) for text in texts
    }
