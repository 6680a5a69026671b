"""A small synthetic retail dataset covering the edge cases that the schemas allow.

Values are drawn from small sets so that ties, zero sums and rounding midpoints are common. Some
CSV lines are intentionally malformed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.support.tables import (
    HEADER,
    amount,
    make_landing_lines,
    day,
    make_fact,
    make_forecast_row,
    forecast_run,
    expected_row_key,
    line,
    noon,
    product,
)

# The latest fact falls on a Sunday, seventy weeks after the first.
FIRST_DAY, LAST_DAY, MARK_DAY = -385, 104, 100

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
KNOWN_CODES = ["A", "a", "A ", "", "B", "C1", "D", "BAG", "Ａ", "\U0001f600"]
CODES = [*KNOWN_CODES, "BAG", "BAG", "BAG", "GHOST", None]
DESCRIPTIONS = [
    "Mug",
    "mug",
    "Mug ",
    "100% 'wool'",
    "UNKNOWN",
    "",
    "  ",
    "x" * 3000,
    None,
]
CUSTOMERS = [*map(str, range(1, 14)), "GUEST", "GUEST", "guest", "", None]
COUNTRIES = ["Norland", "norland", "Île Verte", "Zed", "", "Unspecified", None]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    source_lines = _make_source_lines(rng)
    return {
        "invoice_lines": source_lines,
        "landing_lines": _make_landing_lines(),
        "fact_sales": _make_random_facts(rng)
        + _make_trend_facts()
        + _make_existing_facts(source_lines, rng),
        "dim_product": _make_products(rng),
        "dim_customer": [
            {"customer_id": customer_id} for customer_id in ("1", "2", "7", "GUEST")
        ],
        "dim_location": [
            {"location_id": location_id, "country": country}
            for location_id, country in (
                (1, "Norland"),
                (4, "Unspecified"),
                (9, "Far Isles"),
            )
        ],
        "etl_control": [
            {"last_loaded_date": day(MARK_DAY)},
            {"last_loaded_date": day(3)},
            {},
        ],
        **_make_load_history(rng),
        **_make_forecasts(rng),
        "alert_log": _make_alerts(rng),
    }


def _make_source_lines(rng: Random) -> list[dict]:
    choice = rng.choice
    timestamps = [
        noon(offset) for offset in (60, 98, 100, 101, 103, 110, 118, 190, 196, 199, 205)
    ]
    dst_gap_timestamp = datetime(2024, 3, 31, 1, 30)
    timestamps += [dst_gap_timestamp, noon(101) + timedelta(microseconds=999_999), None]
    lines = [
        line(
            sheet=choice(["one", "two"]),
            invoice_no=choice(
                [*["100", "101", "102", "C100", "c100", "A7", ""] * 3, None]
            ),
            stock_code=choice([*CODES, "NEW"]),
            description=choice(DESCRIPTIONS),
            quantity=choice([1, 2, 2, 10, 40, 0, -1, -3, None]),
            invoice_date=choice(timestamps),
            price=choice([0.01, 0.5, 2.55, 2.56, 5, 5, 12.5, 20, 0, -4, None]),
            customer_id=choice(
                ["7.0", "7", "10.05", "3.0.0", ".0", "GUEST", "GUEST.0", None]
            ),
            country=choice(COUNTRIES),
        )
        for _ in range(500)
    ]
    duplicates = [
        {**choice(lines), "sheet": choice(["one", "two", "three"])} for _ in range(150)
    ]
    decimal_overflow_line = line(
        110, stock_code="YACHT", price="99999999.99", quantity=5000
    )
    return rng.sample([*lines, *duplicates, decimal_overflow_line], 651)


def _make_random_facts(rng: Random) -> list[dict]:
    choice, facts = rng.choice, []
    for _ in range(3000):
        quantity = choice([1, 2, 4, 10, 10, 0, -1, -10])
        price = amount(choice([0.05, 5, 10, 12.5, 20]))
        cost = amount(choice([1, 4, 5, 8, 15, None]))
        min_day = choice([FIRST_DAY] * 9 + [LAST_DAY - 14])
        facts.append(
            make_fact(
                choice([rng.randint(min_day, LAST_DAY)] * 30 + [None]),
                revenue=price * quantity,
                profit=cost and (price - cost) * quantity,
                invoice_no=str(rng.randint(1, 400)),
                stock_code=choice(CODES),
                customer_id=choice(CUSTOMERS),
                location_id=choice([1, 1, 1, 4, 9, 77, None]),
                quantity=quantity,
                unit_price=price,
                unit_cost=cost,
                is_return=choice([False] * 8 + [True, None]),
                loaded_at=choice([noon(0), noon(75), noon(76), noon(105), None]),
            )
        )
    returns_only_year_fact = make_fact(
        date_id=date(2020, 6, 1), revenue=-5, profit=None, is_return=True
    )
    return [
        *facts,
        {**returns_only_year_fact, "customer_id": "returns only"},
        make_fact(LAST_DAY, customer_id="one order"),
        make_fact(50, revenue=-7, customer_id="in the red"),
    ]


def _make_trend_facts() -> list[dict]:
    """Build weekly sales that are flat, rise linearly, or end at or just over the risk threshold."""
    n_weeks = (LAST_DAY - FIRST_DAY) // 7
    series = {
        "FLAT": [100] * n_weeks,
        "RISING": [amount("0.05") * week + 60 for week in range(n_weeks)],
        "AT RISK": [100] * (n_weeks - 4) + [140, 120, 120, 20],
        "NEARLY": [100] * (n_weeks - 4) + [140, 120, 120, 60],
        "ON THE LINE": [100] * (n_weeks - 4) + [160, 120, 80, 40],
    }
    return [
        make_fact(FIRST_DAY + 7 * week, revenue, None, stock_code=code, quantity=3)
        for code, revenues in series.items()
        for week, revenue in enumerate(revenues)
    ]


def _make_existing_facts(source_lines: list[dict], rng: Random) -> list[dict]:
    """Build facts keyed by source lines, including duplicates and null or mismatched dates."""
    required = ("invoice_no", "stock_code", "quantity", "invoice_date", "price")
    complete_rows = [
        row for row in source_lines if all(row[name] is not None for name in required)
    ]
    historical_rows = [
        row for row in complete_rows if row["invoice_date"].date() <= day(LAST_DAY)
    ]
    return [
        make_fact(
            date_id=rng.choice([row["invoice_date"].date()] * 3 + [day(-200), None]),
            source_row_key=expected_row_key(row, rng.choice([0, 0, 1])),
        )
        for row in rng.choices(historical_rows, k=150)
    ]


def _make_products(rng: Random) -> list[dict]:
    return [
        product(
            code,
            description=rng.choice([*DESCRIPTIONS, code, code, code]),
            unit_cost=rng.choice([1, 5, 8, None]),
            first_seen_date=rng.choice([day(-400), day(400), None]),
        )
        for code in (
            *KNOWN_CODES,
            "FLAT",
            "RISING",
            "AT RISK",
            "NEARLY",
            "ON THE LINE",
            "UNSOLD",
        )
    ]


def _make_load_history(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    runs = []
    for run_id in rng.sample(range(1, 60), 30):
        started_at = choice([noon(offset) for offset in (-90, -40, 0, 1, 31, 89, 200)])
        runs.append(
            {
                "run_id": run_id,
                "started_at": started_at,
                "finished_at": choice(
                    [started_at + timedelta(days=1, microseconds=250), None]
                ),
                "status": choice(
                    ["completed", "Completed", "failed", "failed", "running"]
                ),
                "source_path": "inbox",
            }
        )
    checks = [
        {
            "run_id": rng.randint(1, 40),
            "check_name": choice(["keys", "Rows", "values"]),
            "status": choice(["passed", "warning", "failed"]),
            "checked_at": noon(choice([0, 1])),
        }
        for _ in range(120)
    ]
    return {"etl_run_log": runs, "etl_quality_check": checks}


def _make_forecasts(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    week_by_run = {1: 70, 2: 91, 3: 98, 4: 91, 5: 98, 9: 98}
    runs = [
        forecast_run(1, week_by_run[1], backtest_wape=61.5),
        forecast_run(2, week_by_run[2], created_at=noon(95)),
        forecast_run(3, week_by_run[3], created_at=noon(95)),
        forecast_run(4, week_by_run[4]),
        forecast_run(5, week_by_run[5], created_at=noon(99), status="failed"),
        forecast_run(6, 63),
    ]
    rows = [
        make_forecast_row(
            code,
            run_id,
            week,
            forecast_revenue=choice([0, 0.5, 1.5, -0.4, 70, 1234.5, 1234567.5]),
            lower_revenue=choice([0, 50]),
            upper_revenue=choice([100, 200]),
            expected_change_pct=choice([-60, -20.25, -20.35, -0.04, -0.04, None]),
            risk_level=choice(["high", "high", "high", "normal", "HIGH"]),
            confidence_score=choice([0.605, 0.615, 1]),
        )
        for run_id, week in week_by_run.items()
        for code in rng.sample([*KNOWN_CODES, "GHOST", "FLAT", "UNSOLD"], 11)
    ]
    return {"forecast_run": runs, "forecast_sales": rows}


def _make_alerts(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "triggered_at": choice([*[noon(-3), noon(5), noon(6)] * 9, None]),
            "alert_type": choice(["margin_drop", "forecast_demand_drop", None]),
            "stock_code": choice([*CODES, "FLAT"]),
            "message": choice(["two\nlines", None]),
            "period_end": day(choice([-900, 0, 91, 97, 98, LAST_DAY])),
        }
        for _ in range(90)
    ]


def _make_landing_lines() -> list[dict]:
    def csv_row(
        quantity="2", time="2024-05-01 09:30:00", price="1.50", name="Mug", invoice="1"
    ) -> str:
        return f"{invoice},A,{name},{quantity},{time},{price},7.0,Île Verte"

    quantities = [
        "",
        "+3",
        "-3",
        "007",
        "1.0",
        " 2",
        "2147483647",
        "2147483648",
        "a dozen",
        '"4"',
    ]
    prices = [
        "",
        "5",
        ".5",
        "5.",
        "-1",
        "0",
        "1.500",
        "1.505",
        "1e2",
        "£1",
        '"1,5"',
        "123456789",
    ]
    timestamps = [
        "",
        "5/1/2024 9:30",
        "05/02/2024 23:59",
        "13/1/2024 9:30",
        "2024-02-30 09:30:00",
    ]
    timestamps += [
        "2024-03-31 01:30:00",
        "2024-05-01",
        "2024-05-01T09:30:00",
        "2024-05-01 09:61:00",
    ]
    names = [
        "",
        '""',
        " pad ",
        '"a,b"',
        '"9"" wide"',
        '""""',
        '9" wide',
        '"open',
        '"a"b',
        "\x85£ÿ",
    ]
    names += ["a\rb", '"' + 'long ""text"", ' * 2000 + '"']
    edge_case_rows = [
        *(csv_row(quantity=text) for text in quantities),
        *(csv_row(price=text) for text in prices),
        *(csv_row(name=text) for text in names),
        *(
            csv_row(),
            csv_row(),
            csv_row(invoice="C2", quantity="-1"),
            csv_row() + ",extra",
            "1,A",
            "",
            " ",
            HEADER,
        ),
    ]
    reordered_header = (
        '" COUNTRY",Till,Invoice No,Price,UnitPrice,stockcode,Description,Quantity'
    )
    landing_rows = [
        *make_landing_lines("varied.csv", [HEADER, *edge_case_rows], first_line_no=-3),
        *make_landing_lines(
            "times.csv", [HEADER, *(csv_row(time=text) for text in timestamps)]
        ),
        *make_landing_lines(
            "sent again + 100% é.csv", [HEADER, *[csv_row()] * 5], first_line_no=999_998
        ),
        *make_landing_lines("_depot/a=b.csv", [HEADER, csv_row(invoice="3")]),
        *make_landing_lines(
            "shuffled.csv",
            [
                f"{reordered_header},Invoice Date,CustomerID",
                ",T1,9,2.00,x,B,,1,5/3/2024 8:05,",
            ],
        ),
        *make_landing_lines("header only.csv", [HEADER]),
        *make_landing_lines(
            "no price.csv", [HEADER.replace("Price", "Cost"), csv_row()]
        ),
        *make_landing_lines("blank first line.csv", ["", HEADER, csv_row()]),
        *make_landing_lines("broken header.csv", ['"' + HEADER, csv_row()]),
        *make_landing_lines("shouting.CSV", [HEADER, csv_row()]),
        *make_landing_lines("notes.txt", ["Prices are in £."]),
    ]
    return landing_rows + landing_rows[::7]
