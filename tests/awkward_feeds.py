"""Generate small feeds with frequent edge cases. All data, including the corrupted text, is synthetic.

The feeds are skewed: one fund, one investor and one group of duplicates each make up a large share of their feed.
Values have low cardinality, so ties and rounding midpoints are common. Feed positions may be negative and do not
follow arrival order.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

FIRST_DAY, DAYS = date(2024, 11, 1), 516
FUND_CODES = list(range(101, 115))
HOT_FUND = 101
CONSTANT_FUND = 104
WEEKLY_FUND = 112
UNPRICED_FUND = 113
SILENT_FUND = 114
UNKNOWN_FUND = 999

BAD_DATES = [
    None,
    "",
    "N/A",
    "31/02/2025",
    "31-12-9999",
    "1677-12-31",
    "2025/01/02",
    "1-2-25",
    "2025-01-02\n",
]
BAD_NUMBERS = [
    None,
    "",
    "NaN",
    " N/A ",
    "1d",
    "1,204.50",
    "Infinity",
    "1e999",
    "0x10",
    "\t5",
    "0",
    "-0.0",
    "-3.5",
]
EDGE_CASE_TEXTS = [
    "North",
    "north",
    "North ",
    'Say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "T\u00e9n",
    None,
    "NA",
]
CATEGORIES = ["Equity", "equity", "Debt", None]
TRANSACTION_TYPES = [
    "SIP",
    "sip",
    "S.I.P.",
    "SIP ",
    " Lump Sum\n",
    "LUMPSUM",
    "redeem",
    " Redemption",
]
KYC_STATUSES = ["Verified", "KYC Verified\t", "pending", "Pending", "REJECTED"]
BAD_LABELS = [None, "", "Lump-Sum", "lump  sum", "S\u0130P", "On Hold"]


def _random_date_string(rng: Random, day: date) -> str | None:
    if rng.random() < 0.02:
        return rng.choice(BAD_DATES)
    date_strings = [
        day.isoformat(),
        f" {day:%d-%m-%Y} ",
        f"{day.day}/{day.month}/{day.year}",
        f"{day.year}-{day.month}-{day.day}",
    ]
    return rng.choice(date_strings)


def _maybe_corrupt(
    rng: Random, value: object, replacements: list, probability: float = 0.04
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _simulate_delivery(rng: Random, dated_rows: list[tuple[date, dict]]) -> list[dict]:
    """Assign arrival times and feed positions that simulate late, out-of-order delivery, then shuffle the rows."""
    positions = sorted(rng.sample(range(-(2**40), 2**60), len(dated_rows)))
    in_feed_order = sorted(
        dated_rows,
        key=lambda pair: pair[0] + timedelta(_maybe_corrupt(rng, 0, [5, 90, 400], 0.3)),
    )
    rows = []
    for position, (day, row) in zip(positions, in_feed_order):
        delay = timedelta(days=_maybe_corrupt(rng, 0, [-1, 7, 8, 10, 11, 200], 0.3))
        rows.append(
            {
                **row,
                "feed_pos": position,
                "received_at": datetime.combine(day, time(23, 30)) + delay,
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_fund(rng: Random, code: int) -> dict:
    return {
        "amfi_code": code,
        "scheme_name": rng.choice(["Alpha", "alpha", ' Beta, "Plus" \\', "N/A", ""]),
        "fund_house": (
            "House A" if code < 108 else rng.choice(["House B", "House B", None])
        ),
        "category": rng.choice(CATEGORIES),
        "plan_type": rng.choice(["Direct", "Regular", "direct", None]),
        "launch_date": rng.choice(["2010-01-05", "5/1/2010", "soon", None]),
    }


def _generate_prices(rng: Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.01) for _ in range(DAYS)]
    rows = []
    for code in [*FUND_CODES, UNKNOWN_FUND, None]:
        price = 20.0
        for offset in range(
            0, 0 if code == SILENT_FUND else DAYS - code % 3 * 9 if code else 20
        ):
            day = FIRST_DAY + timedelta(offset)
            price *= (
                1
                + market_returns[offset]
                + rng.gauss(0, 0.001 if code in (102, 103, 105) else 0.01)
            )
            if day.weekday() > (0 if code == WEEKLY_FUND else 4) or (
                code == 106 and 100 < offset < 170
            ):
                continue
            nav = (
                "16"
                if code == CONSTANT_FUND
                else f"{price:.4f}" + _maybe_corrupt(rng, "", ["5", "49", "51"], 0.2)
            )
            if code not in (CONSTANT_FUND, 102, 103, 105):
                nav = _maybe_corrupt(
                    rng,
                    nav,
                    [f"{price * 10:.2f}", f"{price / 10:.3f}", "0.00004"],
                    0.005,
                )
                nav = _maybe_corrupt(
                    rng,
                    nav,
                    BAD_NUMBERS,
                    1.0 if code == UNPRICED_FUND or offset < 4 else 0.06,
                )
            for duplicate_index in range(
                rng.choice([8, 9]) if code == HOT_FUND else _maybe_corrupt(rng, 1, [2])
            ):
                nav_fields = {
                    "nav_date": _random_date_string(rng, day),
                    "nav": _maybe_corrupt(
                        rng, nav, ["21", None], 0.3 * (duplicate_index > 0)
                    ),
                }
                rows.append(
                    (
                        day,
                        {
                            "amfi_code": code,
                            "scheme_name": _maybe_corrupt(
                                rng, "Alpha", EDGE_CASE_TEXTS
                            ),
                            **nav_fields,
                        },
                    )
                )
    return _simulate_delivery(rng, rows)


def _generate_transactions(rng: Random) -> list[dict]:
    rows = []
    for index in range(3000):
        day = FIRST_DAY + timedelta(
            _maybe_corrupt(rng, rng.randrange(DAYS), [3, 368, 369], 0.2)
        )
        row = {
            "transaction_id": _maybe_corrupt(
                rng, f"T{index}", [None, "NULL", "T7", "T7", f"T{index - 1}"], 0.3
            ),
            "investor_id": _maybe_corrupt(
                rng, f"I{rng.randrange(60)}", ["POOL"] * 18 + ["pool", None], 0.37
            ),
            "amfi_code": _maybe_corrupt(
                rng, rng.choice(FUND_CODES), [HOT_FUND] * 18 + [UNKNOWN_FUND, None], 0.4
            ),
            "transaction_type": _maybe_corrupt(
                rng, rng.choice(TRANSACTION_TYPES), BAD_LABELS
            ),
            "amount": _maybe_corrupt(
                rng,
                rng.choice(
                    ["0.1", "0.2", "1.005", "0.0008", "25000", "+5e4", "333.33"]
                ),
                BAD_NUMBERS,
            ),
            "transaction_date": _random_date_string(rng, day),
            "kyc_status": _maybe_corrupt(rng, rng.choice(KYC_STATUSES), BAD_LABELS),
            "state": rng.choice(EDGE_CASE_TEXTS),
        }
        rows.append((day, row))
    return _simulate_delivery(rng, rows)


def _generate_performance(rng: Random) -> list[dict]:
    rows = []
    for _ in range(500):
        day = FIRST_DAY + timedelta(rng.randrange(0, DAYS, 15))
        choices = {
            "returns_1y_pct": ["0.5", "-0.5", "0.51", "7.125", "-80", "150", "150.01"],
            "returns_3y_pct": ["12", "12", "9.5", "-80.01"],
            "returns_5y_pct": ["8"],
            "expense_ratio_pct": ["0.09", "0.1", "0.995", "1.0", "2.5", "2.51"],
            "aum_cr": ["100.1", "200.2", "300.3"],
        }
        measures = {
            name: _maybe_corrupt(rng, rng.choice(values), BAD_NUMBERS)
            for name, values in choices.items()
        }
        code = _maybe_corrupt(rng, rng.choice(FUND_CODES), [UNKNOWN_FUND, None])
        rows.append(
            (
                day,
                {
                    "amfi_code": code,
                    "period_end_date": _random_date_string(rng, day),
                    **measures,
                },
            )
        )
    return _simulate_delivery(rng, rows)


def _generate_corrections(rng: Random) -> list[dict]:
    messages = [
        {
            "correction_id": correction_id,
            "amfi_code": rng.choice(
                [HOT_FUND, HOT_FUND, WEEKLY_FUND, SILENT_FUND, UNKNOWN_FUND, None]
            ),
            "nav_date": _random_date_string(
                rng, FIRST_DAY + timedelta(rng.randrange(-3, 20))
            ),
            "nav": _maybe_corrupt(
                rng,
                rng.choice(["11.00005", "11.00015", "12"]),
                [*BAD_NUMBERS, "0.00005"],
                0.2,
            ),
            "change_type": rng.choice(
                ["upsert", " UPSERT\t", "upsert", "Delete", "replace", None]
            ),
            "issued_at": datetime(2025, 1, rng.randint(1, 3)),
        }
        for correction_id in range(250)
    ]
    return rng.sample(messages + messages[:30], 280)


def _generate_fund_changes(rng: Random) -> list[dict]:
    changes = [
        {
            **_generate_fund(rng, rng.choice([*FUND_CODES[:9], 300, 200])),
            "effective_date": FIRST_DAY + timedelta(offset),
        }
        for offset in rng.choices(range(0, DAYS, 60), k=70)
    ]
    chain = [(code, code + 1) for code in range(400, 407)]
    mergers = [
        (101, 110),
        (101, 400),
        *chain,
        (102, 103),
        (103, 104),
        (104, 103),
        (105, 105),
    ]
    changes += [
        {
            **_generate_fund(rng, source),
            "effective_date": date(2025, 6, 1),
            "merged_into": target,
        }
        for source, target in mergers
    ]
    messages = [
        {**change, "change_id": change_id} for change_id, change in enumerate(changes)
    ]
    return rng.sample(messages + messages[::5], len(messages) + len(messages[::5]))


def _generate_branch_lines(rng: Random) -> list[dict]:
    headers = [
        "\ufefftransaction_id,amount,state",
        '"state",note,"amount",amount',
        'amo"unt,state',
        "\ufeff",
        "amount",
    ]
    fragments = ["a", " b ", ",", ",", '"', '""', '"x,y"', "\\", "N/A", ""]
    rows = []
    for file_index, header in enumerate(headers):
        lines = [
            "  ",
            header,
            *["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(80)],
        ]
        rows += [
            {"file_name": f"f{file_index}.csv", "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, start=1)
        ]
    return rng.sample(rows, len(rows))


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every feed, keyed by feed name."""
    rng = Random(seed)
    positions = rng.sample(range(-50, 50), len(FUND_CODES))
    return {
        "fund_master": [
            {**_generate_fund(rng, code), "feed_pos": position}
            for code, position in zip(FUND_CODES, positions)
        ],
        "nav_history": _generate_prices(rng),
        "investor_transactions": _generate_transactions(rng),
        "scheme_performance": _generate_performance(rng),
        "nav_corrections": _generate_corrections(rng),
        "fund_changes": _generate_fund_changes(rng),
        "branch_csv_lines": _generate_branch_lines(rng),
    }
