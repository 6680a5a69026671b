"""Tests for the strict CSV parsing expressions. The malformed values are synthetic."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from tests.support.compare import collect_rows
from tillhouse.functions import csv_text


def run_parser(spark, parse, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    rows = collect_rows(df.withColumn("value", parse(col("text"))))
    return {row["text"]: row["value"] for row in rows}


def generate_csv_strings(max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product('a,"', repeat=length)
    ]


def test_line_splits_if_and_only_if_it_is_valid_csv(spark):
    max_length = 7
    encodings_by_length = defaultdict(dict)
    for cell in generate_csv_strings(max_length):
        quoted = '"' + cell.replace('"', '""') + '"'
        for text in [quoted] if cell.strip("a") else [quoted, cell]:
            encodings_by_length[len(text)][text] = cell or None

    valid_lines, stack = {}, [("", [])]
    while stack:
        prefix, cells = stack.pop()
        for length in range(max_length - len(prefix) + 1):
            for text, cell in encodings_by_length[length].items():
                valid_lines[prefix + text] = [*cells, cell]
                stack.append((f"{prefix}{text},", [*cells, cell]))

    def split(line):
        return transform(csv_text.split_cells(line), csv_text.cell_text)

    texts = generate_csv_strings(max_length)
    assert run_parser(spark, split, texts) == {
        text: valid_lines.get(text) for text in texts
    }


@pytest.mark.parametrize(
    "parse, valid, invalid",
    [
        (
            csv_text.parse_quantity,
            {"007": 7, "+3": 3, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 2", "2\n", "1e3", "-"],
        ),
        (
            csv_text.parse_price,
            {"5": 5, ".5": 0.5, "-1.500": -1.5, "99999999.99": Decimal("99999999.99")},
            ["1.505", "100000000", "1,50", "£1", "1e2", ".", "NaN", " 1"],
        ),
        (
            csv_text.parse_time,
            {
                "2/29/2024 0:05": datetime(2024, 2, 29, 0, 5),
                "2024-03-31 01:30:59": datetime(2024, 3, 31, 1, 30, 59),
            },
            [
                "2/29/2023 0:05",
                "1/2/24 9:00",
                "1/2/2024 24:00",
                "2024-3-31 01:30:00",
                "2024-03-31",
            ],
        ),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(spark, parse, valid, invalid):
    assert run_parser(spark, parse, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
