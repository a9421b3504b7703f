"""Generate small synthetic tables with many edge cases and hot keys.

Dates and times are drawn at coarse intervals, so ties, adjacent periods and boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from spanbook.operators.skew import MIN_HOT_ROWS
from spanbook.schemas import NUTRIENTS

HOT_KEY_ROW_COUNT = MIN_HOT_ROWS * 3 // 2
PLACEHOLDER_EMAIL = "nobody@mail.example"
SHARED = "team@mail.example"
LARGE_ID = 2**40

_VALID_EMAILS = [
    template.format(n)
    for template in ("ana{}@a.example", "o'b{}@b.example")
    for n in range(45)
]
_EDGE_CASE_EMAILS = [
    None,
    "",
    " ",
    "-",
    "ANA1@a.example",
    " ana2@a.example",
    "ana3@a.example\t",
    "é@😀",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-2",
    " 2023-1-2 ",
    "2024-02-30",
    "45352",
    "2099-12-31",
    "n/a",
]
_COUNTS = [
    "15",
    "15",
    "15.0",
    "7.9",
    "-1",
    "0",
    " 3 ",
    "7,5",
    "2147483647",
    "2147483648",
    "",
    None,
]
_FLAGS = ["1", "TRUE", " n", "0", "si", "1.0", "", None]
_FRUITS = [
    "Fig",
    "Kiwi",
    "Blood Orange",
    "Orange",
    "Red Blood Orange",
    "Açaí",
    "A.(b)|c",
    "Lime ",
]
_NAMES = ["Ana", "ana", "O'B", "", " ", None]


def generate_all_tables(seed):
    """Generate rows for every landed table except the drop folder."""
    rng = random.Random(seed)
    return {
        "leave_template_rows": generate_template_rows(rng),
        "employees": employees(rng),
        "leave_balances": balances(rng),
        "fruit_options": fruit_options(),
        "form_runs": form_runs(rng),
        "drink_orders": drink_orders(rng),
        "nutrition_responses": nutrition_responses(rng),
    }


def _generate_period(rng, step=120):
    start = date(2021, 1, 1) + timedelta(step * rng.randrange(1800 // step))
    length = rng.choice([-1, 0, 1, 1, 1, 2, 2, 3, 7]) * 120 - rng.choice([0, 1, 1])
    return start, start + timedelta(length + (rng.randrange(60) if step == 1 else 0))


def _generate_timestamp(rng, step, n_steps):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, 600_000]))
    return datetime(2025, 10, 30) + step * rng.randrange(n_steps) + jitter


def generate_template_rows(rng):
    def generate_date_cell(day):
        return rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.03 else str(day)

    periods = [
        (rng.choice(_VALID_EMAILS + _EDGE_CASE_EMAILS), *_generate_period(rng))
        for _ in range(330)
    ]
    periods += rng.choices(periods, k=120)
    periods += [(PLACEHOLDER_EMAIL, *_generate_period(rng, step=1)) for _ in range(500)]
    periods += [
        (SHARED, "2021-01-01", "2021-12-27"),
        (SHARED, "2024-04-15", "2024-08-12"),
    ]
    raw_rows = [
        (email, generate_date_cell(start), generate_date_cell(end))
        for email, start, end in periods
    ]
    raw_rows += [(PLACEHOLDER_EMAIL, "2019-01-01", "2019-12-31")] * HOT_KEY_ROW_COUNT
    rng.shuffle(raw_rows)
    return [
        (
            LARGE_ID + i,
            rng.choice([LARGE_ID, LARGE_ID, rng.randrange(25)]),
            _generate_timestamp(rng, timedelta(days=11), 7),
            *row,
            *rng.choices(_COUNTS[: rng.choice([3, None])], k=3),
            rng.choice(_FLAGS[: rng.choice([2, None])]),
        )
        for i, row in enumerate(raw_rows)
    ]


def employees(rng):
    emails = [
        PLACEHOLDER_EMAIL,
        SHARED,
        *_VALID_EMAILS[5:],
        *rng.choices(_VALID_EMAILS, k=50),
        *_EDGE_CASE_EMAILS,
    ]
    padded_emails = [
        f" {email}" if email in _VALID_EMAILS and rng.random() < 0.3 else email
        for email in emails
    ]
    padded_emails += rng.choices([SHARED, f"{SHARED} "], k=HOT_KEY_ROW_COUNT)
    return list(enumerate(padded_emails, start=LARGE_ID))


def balances(rng):
    employee_ids = [None, 7, *range(LARGE_ID, LARGE_ID + 160)]
    periods = [(rng.choice(employee_ids), *_generate_period(rng)) for _ in range(420)]
    periods += [(LARGE_ID, *_generate_period(rng, step=1)) for _ in range(300)]
    periods += rng.choices(periods, k=60)
    periods = [
        tuple(None if rng.random() < 0.02 else v for v in period) for period in periods
    ]
    periods += [(LARGE_ID, date(2019, 2, 1), date(2019, 3, 1))] * HOT_KEY_ROW_COUNT
    counts = [15, 15, 10, 5, 5, 0, -5, None, 2**31 - 1, -(2**31)]
    flags = [1, 1, 0, None]
    timestamps = [None, datetime(2024, 3, 31, 2, 30), datetime(2025, 1, 1, 0, 0, 0, 1)]
    return [
        (
            *period,
            *rng.choices(counts, k=3),
            rng.choice(flags),
            *rng.choices(timestamps, k=2),
        )
        for period in periods
    ]


def fruit_options():
    options = [(name, name.strip().lower()) for name in _FRUITS[1:]]
    edge_cases = [
        ("Fig", None),
        ("Fig", "fig"),
        ("Kiwi", "other"),
        ("Blood  Orange", "orange"),
    ]
    return [
        (n, *option)
        for n, option in enumerate([*options, *edge_cases, (None, "x"), (" ", "x")])
    ]


def form_runs(rng):
    def generate_selections():
        fruits = _FRUITS + rng.choice([[], [], [], [None, "kiwi", "Lime", " "]])
        return None if rng.random() < 0.05 else rng.choices(fruits, k=rng.randrange(8))

    session_ids = [rng.choice([None, *range(25)]) for _ in range(700)] + [
        LARGE_ID
    ] * HOT_KEY_ROW_COUNT
    rng.shuffle(session_ids)
    runs = []
    for i, session_id in enumerate(session_ids):
        ran_at = _generate_timestamp(
            rng, timedelta(minutes=15), 2000 if session_id == LARGE_ID else 60
        )
        received_at = ran_at + timedelta(
            seconds=rng.choice([-5, 1, 600, 600.5, 90_000])
        )
        submitted = rng.choice([True, False, False, None])
        name = rng.choice(_NAMES)
        runs.append(
            (
                LARGE_ID + i,
                session_id,
                ran_at,
                received_at,
                name,
                generate_selections(),
                submitted,
            )
        )
    return runs + rng.choices(runs, k=200)


def drink_orders(rng):
    def generate_ingredients():
        words = rng.choices(
            [*_FRUITS, "Blood", "Red", "kiwi", "Fig\tKiwi"], k=rng.randrange(4)
        )
        return rng.choice(["", " "]) + rng.choice([" ", " ", "  ", ""]).join(words)

    orders = [
        (
            _generate_timestamp(rng, timedelta(days=3), 60),
            rng.choice([generate_ingredients(), generate_ingredients(), None]),
            rng.choice(_NAMES),
        )
        for _ in range(250)
    ]
    orders += [(None, "Fig ", "Ana"), *rng.choices(orders, k=30)]
    orders += [
        (_generate_timestamp(rng, timedelta(seconds=20), 6000), "Fig ", "Ana")
        for _ in range(HOT_KEY_ROW_COUNT)
    ]
    return [(order_id, *order) for order_id, order in enumerate(orders, start=LARGE_ID)]


def nutrition_responses(rng):
    def generate_body():
        values = [
            52,
            9.4,
            1e-3,
            -0.5,
            10**20,
            None,
            "9.4 g",
            "7",
            True,
            [1],
            {"fat": 1},
        ]
        nutrients = {name: rng.choice(values) for name in (*NUTRIENTS, "Protein")}
        payload = {
            "family": rng.choice(["Rosaceae", 'Añ"o', "", 5, None, ["x"]]),
            "nutrition": rng.choice([nutrients] * 8 + [{}, None, [nutrients], "none"]),
        }
        text = json.dumps(payload, indent=rng.choice([None, 1]))
        edge_cases = [f" {text}\n", f"[{text}]", text[:-1], text * 2, "<p>", None]
        return rng.choice([text] * 12 + edge_cases)

    search_terms = [None, "unlisted", *(name.strip().lower() for name in _FRUITS[:-1])]
    responses = [
        (
            LARGE_ID + i,
            rng.choice(search_terms),
            _generate_timestamp(rng, timedelta(hours=8), 60),
            rng.choice([200] * 6 + [404, 503, None]),
            generate_body(),
        )
        for i in range(500)
    ]
    for day, status in ((1, 500), (2, None), (4, 429), (5, 404)):
        responses.append((day, "kiwi", datetime(2025, 9, day), status, None))
    return responses + rng.choices(responses, k=30)
