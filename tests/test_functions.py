"""Test column functions against plain Python and NumPy reference results."""

import math
import random
import re
import struct
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, transform

from accrete.functions import bitmaps, vectors
from accrete.functions.formatting import json_object, two_decimals
from accrete.functions.labels import Bands, label_ordinal, ordinal_label
from accrete.functions.numeric import checked_divide, digamma
from accrete.functions.periods import clock_minutes, parse_day
from accrete.functions.text import (
    character_counts,
    first_match,
    normalize_line,
    word_prefix_pattern,
)
from accrete.sources.literals import literal_rows
from tests.support import to_sorted_rows


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, value_type, values):
        df = literal_rows(spark, enumerate(values), f"at int, value {value_type}")
        return [
            result
            for _, result in sorted(df.select("at", column_fn(df.value)).collect())
        ]

    return evaluate


def test_bands_use_exclusive_lower_bounds(apply):
    bands = Bands({"fair": 10, "great": 20}, otherwise="poor")
    assert bands.labels == ("great", "fair", "poor")
    classes = apply(bands.classify, "double", [20.1, 20, 10, None, math.nan, math.inf])
    assert classes == ["great", "fair", "poor", "poor", "poor", "great"]


def test_converts_between_labels_and_ordinals(apply):
    labels = ["G", "F", "C"]
    assert apply(lambda v: label_ordinal(v, labels), "string", ["C", "g", None]) == [
        3,
        None,
        None,
    ]
    assert apply(lambda v: ordinal_label(v, labels), "int", [1, 0, 4]) == [
        "G",
        None,
        None,
    ]


def test_clock_minutes_parses_only_valid_durations(apply):
    durations = [
        "34:30",
        "12",
        "34.000:30",
        None,
        "",
        "5:",
        ":5",
        "-3",
        "0:21:40",
        "17:xx",
    ]
    assert apply(clock_minutes, "string", durations) == [34.5, 12, 34.5] + [None] * 7


def test_parse_day_returns_null_for_invalid_or_malformed_timestamps(apply):
    valid = ["2024-02-29 23:59:59", "2024-02-29 00:00:00.123456"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29",
        "2024-02-29 00:00:00Z",
    ]
    assert (
        apply(parse_day, "string", valid + invalid)
        == [date(2024, 2, 29)] * 2 + [None] * 4
    )


def test_bitmaps_encode_active_dates(apply):
    days = [
        date(2022, 12, 31),
        *(date(2023, 1, day) for day in (1, 30, 30, 31)),
        date(2023, 2, 1),
    ]

    def build_bitmaps(dates):
        recency_bits = bitmaps.recency_bitmap(dates, lit(date(2023, 1, 31)))
        return F.struct(
            recency_bits,
            bitmaps.recency_bitmap(dates, lit(date(2023, 1, 30)), days=30),
            bitmaps.calendar_bitmap(dates, lit(date(2023, 1, 1))),
            bitmaps.bit_string(recency_bits),
            bitmaps.active_within(recency_bits, 1),
            bitmaps.active_within(recency_bits, 31),
        )

    assert [
        tuple(row) for row in apply(build_bitmaps, "array<date>", [days, days[:2], []])
    ] == [
        (0xC0000002, 0x80000004, 0x60000001, f"{0xC0000002:b}", True, True),
        (2, 4, 1, f"{2:032b}", False, True),
        (0, 0, 0, "0" * 32, False, False),
    ]


def test_calendar_bitmap_rejects_more_days_than_bits(spark):
    with pytest.raises(ValueError):
        bitmaps.calendar_bitmap(col("dates"), col("first"), days=33)


def test_two_decimals_matches_printf_across_magnitudes(apply):
    rng = random.Random(1)
    numbers = [
        0.125,
        0.375,
        2.675,
        0.005,
        -0.001,
        5e-324,
        1e12,
        1e12 + 0.996,
        1e23,
        1.7e308,
    ]
    numbers += [2.0**power for power in range(36, 200, 12)]
    numbers += [rng.randrange(20_000) / 100 + 0.005 for _ in range(2000)]
    numbers += [rng.uniform(-1, 1) * 2 ** rng.randint(30, 70) for _ in range(2000)]
    numbers += filter(math.isfinite, struct.unpack("200d", rng.randbytes(1600)))
    assert apply(two_decimals, "double", numbers) == [
        f"{number:.2f}" for number in numbers
    ]
    assert (
        apply(two_decimals, "double", [None, math.nan, math.inf, -math.inf])
        == [None] * 4
    )


def test_json_object_preserves_nulls_and_field_order(apply):
    a_col = lit(1).alias("a")
    objects = apply(
        lambda value: json_object(value.alias("z"), a_col), "string", [None, 'é"']
    )
    assert objects == ['{"z":null,"a":1}', '{"z":"é\\"","a":1}']


def test_checked_divide_flags_division_by_zero(apply):
    results = apply(
        lambda divisor: checked_divide(lit(10), divisor), "int", [2, 0, None]
    )
    assert list(map(tuple, results)) == [
        (5, None),
        (None, "Cannot divide by zero"),
        (None, None),
    ]


def test_digamma_matches_harmonic_sums(apply):
    counts = [1, 2, 31, 32, 33, 34, 1000, 10**5]
    expected = [
        math.fsum(1 / n for n in range(1, count)) - np.euler_gamma for count in counts
    ]
    assert apply(digamma, "bigint", counts) == pytest.approx(expected, abs=1e-13)
    assert apply(digamma, "bigint", [10**13]) == pytest.approx(
        [math.log(10**13)], abs=1e-13
    )


def test_normalize_line_matches_python_upper_and_strip(apply):
    code_points = [*range(0x180), *range(0x2000, 0x2070), 0x3000]
    lines = [f"{chr(code_point)} a {chr(code_point)}" for code_point in code_points]
    assert apply(normalize_line, "string", lines) == [
        line.upper().strip() for line in lines
    ]


def test_word_prefix_pattern_respects_unicode_word_boundaries(apply):
    lines = [
        "Spain is pretty",
        "S",
        "éSkal Sévrin",
        "\U0001d400Sam Sue",
        "it's_So S_",
        "'S9'",
        "",
    ]
    expected = [
        match and match.group() for match in (re.search(r"\bS\w+", x) for x in lines)
    ]
    assert (
        apply(lambda v: first_match(v, word_prefix_pattern("S")), "string", lines)
        == expected
    )
    literal_dot_pattern = word_prefix_pattern("a.")
    assert apply(
        lambda v: first_match(v, literal_dot_pattern), "string", ["abc a.c"]
    ) == ["a.c"]


def test_reshape_and_swap_axes_in_three_dimensions(apply):
    values = list(range(16))

    def reshape_and_swap(vector):
        return transform(vectors.reshape(vector, 2, 4), vectors.swap_axes)

    expected = np.reshape(values, (2, 2, 4)).swapaxes(1, 2).tolist()
    assert apply(reshape_and_swap, "array<int>", [values, values[:12], []]) == [
        expected,
        None,
        None,
    ]


def test_vector_functions_match_numpy_on_special_values(apply):
    edge_cases = [math.nan, math.inf, -math.inf, 0.0, -2.5, 3.7, 1e300]
    xs = np.repeat(edge_cases, len(edge_cases))
    ys = np.tile(edge_cases, len(edge_cases))

    def apply_vector_functions(pair):
        x, y = pair[0], pair[1]
        return array(
            vectors.greater(x, y).cast("array<double>"),
            vectors.maximum(x, y),
            vectors.add(x, y),
            vectors.fractional_parts(x),
            vectors.whole_parts(x),
            vectors.square_roots(x),
        )

    (actual,) = apply(
        apply_vector_functions, "array<array<double>>", [[list(xs), list(ys)]]
    )
    with np.errstate(invalid="ignore"):
        expected = [xs > ys, np.maximum(xs, ys), xs + ys, *np.modf(xs), np.sqrt(xs)]
    np.testing.assert_array_equal(actual, expected)


def test_character_counts_are_per_row_across_chunks(spark):
    rng = random.Random(3)
    sizes = (5, 2**18 - 5, 0, 700_000, 1)
    texts = [
        None,
        *("".join(rng.choices("ab\0é\U0010ffff", k=size)) for size in sizes),
        None,
    ]
    df = literal_rows(spark, enumerate(texts), "id int, text string").coalesce(1)
    expected = [
        (
            row_id,
            None if text is None else [n for _, n in sorted(Counter(text).items())],
        )
        for row_id, text in enumerate(texts)
    ]
    assert to_sorted_rows(df.select("id", character_counts(col("text")))) == expected
