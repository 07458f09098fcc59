"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from monthcast.operators.extract import AMOUNT_COLUMNS, MEASURES
from monthcast.periods import DEFAULT_RUN_TS, DayRange
from tests.support import days, fact, morning_after

CHANNELS = [
    "search",
    "SEARCH",
    None,
    "",
    " ",
    "NULL",
    " padded ",
    'a,"quoted"\\ name',
    "two\nlines\r\nand\ra return",
    "#caf\u00e9 \U0001f4b0",
    "#cafe\u0301 \U0001f4b0",
    "long " * 1000,
]
VERTICALS = [
    "Auto Insurance",
    "Insurance, Auto",
    "Life Insurance",
    "Life Insurance ",
    'Pet "Plus" Insurance',
    "auto insurance",
    "\u0130nsurance",
    "Home Loans",
    "",
    None,
]
CALENDAR = [
    ("11/13/2024", "on the anchor", 0.85),
    ("11/02/2024", "padded", 0.9),
    ("10/16/2024", None, 0.7),
    ("11/8/2024", "in the source week", 0.6),
    ("11/8/2024", "listed twice", 0.4),
    ("11/15/2024", "as deep as its source", 0.4),
    ("11/21/2024", "busier\nthan usual", 1.25),
    ("11/22/2024", "blank", None),
    ("11/23/2024", "not a number", math.nan),
    ("11/24/2024", "zero", 0.0),
    ("11/25/2024", "negative", -0.5),
    ("11/26/2024", "infinite", math.inf),
    ("10/30/2024", "a comparator", 0.5),
    ("10/23/2024", "a blank comparator", None),
    ("12/24/2024", "later in the quarter", 0.3),
    ("2/29/2024", "leap day", 0.8),
    ("2/30/2024", "no such day", 0.5),
    (" 11/27/2024", "leading space", 0.5),
    ("11/28/2024\n", "trailing line end", 0.5),
    ("2024-11-29", "another format", 0.5),
    ("11/30/24", "short year", 0.5),
    (None, None, None),
]
CALENDAR_FILES = {
    "good.csv": [
        "DAY_DATE,DAY_COMMENTS,HOLIDAY_PCT_MODIFIER",
        *(f"11/{day}/2024,x,0.{day}" for day in range(13, 23)),
    ],
    "short.txt": [
        'HOLIDAY_PCT_MODIFIER\t"DAY_DATE"',
        "0.5\t11/8/2024",
        ".5\t11/15/2024",
        "2.\t10/16/2024",
        "",
    ],
    "faulty.csv": [
        "DAY_DATE,DAY_COMMENTS,HOLIDAY_PCT_MODIFIER",
        '11/20/2024,"say ""hello"", twice",0.7',
        "11/20/2024,,0.6",
        "11/20/2024,no duplicate but a bad modifier,0",
        '11/21/2024,"",NaN',
        "11/22/2024, spaces stay ,",
        '11/23/2024,"never closed,0.5',
        '11/23/2024,"closed"early,0.5',
        '11/23/2024,bare " quote,0.5',
        "11/23/2024,too,many,0.5",
        "11/23/2024",
        " ",
        "2/30/2024,x,0.5",
        *(
            f"11/24/2024,x,{modifier}"
            for modifier in ("-1", "1e0", "0.5 ", ".", "1.2.3", "half", "Infinity")
        ),
    ],
    "only_faults.csv": ["DAY_DATE,HOLIDAY_PCT_MODIFIER", "soon,0.5"],
    "twice.csv": ["DAY_DATE,DAY_DATE,HOLIDAY_PCT_MODIFIER", "1/1/2025,1/1/2025,0.5"],
    "lower.csv": ["day_date,holiday_pct_modifier", "1/1/2025,0.5"],
    "blank.txt": [""],
    "header_only.txt": ["DAY_DATE\tHOLIDAY_PCT_MODIFIER"],
    "upper.CSV": ["DAY_DATE,HOLIDAY_PCT_MODIFIER", "1/1/2025,0.5"],
}
SPECS = [
    (
        1,
        " media_channel ,Vertical,,VERTICAL",
        "click_revenue, Call_Cost_Center",
        "created_day",
        "a.b",
    ),
    (
        2,
        "campaign_id, created_day",
        "campaign_id, vertical, loaded_at",
        " LOADED_AT ",
        "../no database",
    ),
    (3, "vertical; media_channel", "click_revenu", "vertical", "plain"),
    (4, " , ", None, "", " "),
    (5, "lead_cost", "lead_cost", "created_day,loaded_at", "a.b"),
]
RUNS = [
    (1, datetime(2023, 1, 1, 6), True),
    (2, datetime(2023, 10, 29, 6), True),
    (3, datetime(2024, 3, 10, 2, 30), True),
    (4, datetime(2024, 10, 1, 6), True),
    (5, datetime(2024, 10, 2, 3), True),
    (6, datetime(2024, 10, 2, 3), False),
    (7, datetime(2024, 10, 2, 3), True),
    (8, datetime(2024, 10, 2, 15), False),
    *((10 + day, datetime(2024, 10, day, 6), True) for day in range(3, 20, 2)),
    (40, datetime(2024, 11, 3, 0), True),
    (41, datetime(2024, 11, 14, 2, 59, 59, 999999), True),
    (42, datetime(2024, 11, 14, 12), True),
]


def _random_amount(rng: random.Random, low: int = 50, high: int = 150) -> Decimal:
    return Decimal(rng.randrange(low * 100, high * 100)).scaleb(-2)


def _make_facts(rng: random.Random, anchor: date) -> list[dict]:
    historical_days = days(date(2023, 10, 20), date(2023, 12, 3)) + days(
        date(2024, 2, 20), date(2024, 3, 12)
    )
    calendar = [
        day
        for day in historical_days + days(date(2024, 7, 20), anchor)
        if day != anchor - timedelta(2)
    ]
    rows = []
    for campaign in range(24):
        dimensions = {
            "campaign_id": campaign or None,
            "media_channel": CHANNELS[campaign % len(CHANNELS)],
            "vertical": VERTICALS[
                campaign % 5 if campaign < 16 else campaign % len(VERTICALS)
            ],
        }
        active_days = calendar[
            rng.choice([0, 0, 70, 130]) : rng.choice([None, None, None, -3, -9, -40])
        ]
        for day in (day for day in active_days if rng.random() > 0.1):
            amounts = {
                name: _random_amount(rng)
                for name in AMOUNT_COLUMNS
                if rng.random() < 0.4 and campaign != 7
            }
            days_late = rng.choice([0] * 12 + [1, 7, 30, 31, 32, 45, -3])
            loaded_at = min(
                morning_after(day, rng.choice([2, 3, 3, 6, 12]), days_late),
                DEFAULT_RUN_TS,
            )
            rows.append(fact(day, None, loaded_at=loaded_at, **dimensions) | amounts)
            if rng.random() < 0.03:
                rows.append(fact(day, rng.choice([-5000, 0, 9000]), **dimensions))
    for row in rng.sample(rows, 150):
        reloaded = row | {
            "loaded_at": row["loaded_at"] + timedelta(hours=5, microseconds=1),
            "media_channel": "other",
        }
        rows += [row] * rng.randrange(3) + [reloaded] * (
            rng.randrange(3) if reloaded["loaded_at"] < DEFAULT_RUN_TS else 0
        )
    null_and_future_days = [None, date(2024, 11, 14), date(2024, 11, 20)]
    rows += [
        fact(day, media_channel="only odd days", loaded_at=DEFAULT_RUN_TS)
        for day in null_and_future_days
    ]
    max_values = dict.fromkeys(AMOUNT_COLUMNS, Decimal("9999999999.99")) | {
        "loaded_at": DEFAULT_RUN_TS
    }
    rows.append(
        fact(
            None,
            created_day=date.min,
            fact_id=-(2**63),
            campaign_id=-(2**63),
            **max_values,
        )
    )
    rows.append(
        fact(
            None,
            created_day=date.max,
            fact_id=2**63 - 1,
            campaign_id=2**63 - 1,
            **max_values,
        )
    )
    rng.shuffle(rows)
    return rows


def _make_snapshots(rng: random.Random) -> list[tuple]:
    rows = []
    upload_lags = {
        (10, 2): 1,
        (10, 8): 1,
        (10, 9): 5,
        (11, 1): 1,
        (11, 5): 1,
        (11, 13): 1,
        (11, 14): 1,
    }
    for (month, day_of_month), lag in upload_lags.items():
        written_at = datetime(2024, month, day_of_month, 6)
        anchor = written_at.date() - timedelta(lag)
        month_range = DayRange.month_of(anchor)
        for series in [
            ("Insurance, Auto", "search"),
            (None, None),
            ("Insurance, Life", rng.choice([None, "NULL"])),
        ]:
            for day in days(month_range.first, month_range.last):
                source_day = (
                    anchor - timedelta((anchor - day).days % 7)
                    if day > anchor and series[0]
                    else None
                )
                dimensions = (
                    day,
                    source_day,
                    "Forecast" if day > anchor else "Actual",
                    *series,
                )
                amounts = [round(rng.uniform(-10, 100), 2) + 0.001 for _ in MEASURES]
                rows.append((written_at.date(), written_at, *dimensions, *amounts))
                if day_of_month in (8, 14) and rng.random() < 0.3:
                    amounts[1] = rng.choice([amounts[1], math.nan, math.inf, 1e18])
                    rows += [
                        (
                            written_at.date(),
                            written_at + timedelta(hours=rng.randrange(2)),
                            *dimensions,
                            *amounts,
                        )
                    ] * 2
    no_actuals_ts = datetime(2024, 11, 7)
    edited_ts = datetime(2024, 11, 13, 6)
    return rows + [
        (
            written_at.date(),
            written_at,
            day,
            date(2024, 11, 1),
            kind,
            "Insurance, Auto",
            "stray",
            *[1.0] * 6,
        )
        for written_at in (no_actuals_ts, edited_ts)
        for day, kind in [
            (date(2024, 11, 9), "Forecast"),
            (date(2024, 12, 6), "Forecast"),
            (date(2024, 11, 2), "?"),
        ]
    ]


def _make_feeds(rng: random.Random) -> list[tuple]:
    edge_amounts = [
        None,
        "",
        "NaN",
        "n/a",
        "1,204.50",
        " 5",
        "5\n",
        "1.234",
        "1.",
        "+1",
        "\u0665",
        "12345678901",
        "-0",
    ]
    last_days = [
        date(2024, 2, 29),
        date(2024, 11, 1),
        date(2024, 11, 3),
        date(2024, 11, 13),
        date(2024, 10, 30),
    ]
    rows = []
    for feed in range(30):
        last_day = last_days[feed % len(last_days)]
        verticals = ["a", "", None, "a", 'b,"c"\n'][: 1 + feed % 7]
        for day in days(
            last_day - timedelta(rng.choice([0, 4, 7, 31, 31, 31, 400])), last_day
        ):
            date_str = rng.choice(
                [
                    day.isoformat(),
                    f"{day.month}/{day.day}/{day.year}",
                    f"{day:%m/%d/%Y}",
                ]
            )
            for vertical in verticals if day == last_day or rng.random() > 0.1 else []:
                amounts = [
                    (
                        rng.choice(edge_amounts)
                        if feed % 3 and rng.random() < 0.1
                        else "25"
                    )
                    for _ in MEASURES
                ]
                rows.append(
                    (feed, date_str, vertical, "web" if feed % 4 else None, *amounts)
                )
    invalid_dates = [
        None,
        "",
        "Total",
        "2024-02-30",
        "2024-1-5",
        "2024-11-01 ",
        "2024-11-01T00:00",
        "0000-01-01",
    ]
    rows += [
        (feed, date_str, "a", "web", *["1"] * 6)
        for date_str in invalid_dates
        for feed in (3, 99)
    ]
    return rows + [
        (98, "2024-11-06", "a", "web", *["0"] * 6),
        (98, "2024-11-13", "a", "web", *["-10.5"] * 6),
    ]


def _make_shipments(rng: random.Random) -> list[tuple]:
    timestamps = [datetime(2000, 10, 12, 23, 59, 59), datetime(2000, 11, 14), None]
    timestamps += [datetime(2000, 11, day, 23, 59) for day in range(1, 11) if day != 6]
    amounts = [1.5, 20.25, None, math.nan]
    return [
        (ts, flag, "F", *rng.choices(amounts, k=2))
        for ts in timestamps
        for flag in ("A", "A", "a", None)
    ]


def make_edge_case_tables(anchor: date, seed: int) -> dict[str, list]:
    """Generate rows for every input table. The latest fact before the run date is dated ``anchor``."""
    rng = random.Random(seed)
    control_amounts = [None, Decimal(25), Decimal(35), Decimal(725), Decimal(-15)]
    return {
        "revenue_facts": _make_facts(rng, anchor),
        "holiday_calendar": CALENDAR,
        "forecast_snapshots": _make_snapshots(rng),
        "daily_feeds": _make_feeds(rng),
        "control_totals": [
            (feed, vertical, *rng.choices(control_amounts, k=6))
            for feed in range(0, 40, 2)
            for vertical in rng.choices(["a", "a", "", None, 'b,"c"\n'], k=3)
        ],
        "calendar_lines": [
            (name, line_no, text)
            for name, lines in CALENDAR_FILES.items()
            for line_no, text in enumerate(lines, 1)
        ]
        + [("headless.csv", 2, "1/1/2025,x,0.5")],
        "job_specs": SPECS,
        "job_runs": RUNS,
        "lineitem": _make_shipments(rng),
        "revenue_budgets": [
            (
                line,
                rng.choice([anchor, anchor, date(2024, 9, 1), None]),
                vertical,
                None,
                rng.choice(control_amounts),
            )
            for line, vertical in enumerate(
                rng.choices([*VERTICALS, "Unsold Insurance"], k=30)
            )
        ],
    }
