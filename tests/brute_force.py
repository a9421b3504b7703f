"""Brute-force reference implementations in plain Python, independent of the library."""

from collections import defaultdict
from itertools import combinations

from spanbook.plans.leave.template_sql import TYPED_CTES


def get_typed_batches(tables, batch_expr, run_time_expr):
    """Group the typed rows by ``batch_expr`` into ``(run_time, batch, emails, dates, figures)``."""
    return tables.sql(f"""WITH {TYPED_CTES}
        SELECT {run_time_expr} AS run_time, {batch_expr} AS batch,
               list([person_email]) AS emails, list([period_start, period_end]) AS dates,
               list([days_granted, days_taken, days_left, active::INTEGER]) AS figures
        FROM typed GROUP BY batch""")


def periods_overlap(a, b):
    return None not in (*a, *b) and a[0] <= b[1] and b[0] <= a[1]


def covers(outer, inner):
    return (
        periods_overlap(outer, inner) and outer[0] <= inner[0] and inner[1] <= outer[1]
    )


def candidates(rows):
    """Return the balance values for each ``(email, start, end)`` that passes validation."""
    periods_by_email = defaultdict(lambda: defaultdict(list))
    for email, start, end, *balances in rows:
        if None not in (email, start, end) and start < end:
            periods_by_email[email][start, end].append(balances)
    valid = {}
    for email, periods in periods_by_email.items():
        disjoint = [
            a
            for a in periods
            if not any(a != b and periods_overlap(a, b) for b in periods)
        ]
        for period in disjoint:
            if sum(other[0].year == period[0].year for other in disjoint) == 1:
                valid[email, *period] = max(periods[period], key=_nulls_first_key)
    return valid


def _nulls_first_key(values):
    return [(value is not None, value or 0) for value in values]


def simulate_loads(tables, batches):
    """Apply the batches in run-time order and return the final rows, each tagged with its batch."""
    ids_by_email = defaultdict(list)
    ids_by_trimmed_email = defaultdict(list)
    stored = defaultdict(list)
    for employee_id, email in tables.rows("employees"):
        if email is not None:
            ids_by_email[email].append(employee_id)
            ids_by_trimmed_email[email.strip(" ")].append(employee_id)
    for employee_id, *row in tables.rows("leave_balances"):
        stored[employee_id].append((*row, None))

    for run_time, batch, *columns in sorted(batches):
        to_delete = defaultdict(set)
        to_insert = defaultdict(list)
        for (email, *dates), balances in candidates(
            sum(row, []) for row in zip(*columns)
        ).items():
            overlapping = {
                row[:2]
                for e in ids_by_email[email]
                for row in stored[e]
                if periods_overlap(dates, row[:2])
            }
            covered = {other for other in overlapping if covers(dates, other)}
            for target_id in ids_by_trimmed_email[email]:
                to_delete[target_id] |= covered
                if overlapping == covered:
                    to_delete[target_id].add(tuple(dates))
                    to_insert[target_id].append(
                        (*dates, *balances, run_time, run_time, batch)
                    )
        for target_id, periods in to_delete.items():
            stored[target_id] = [
                row for row in stored[target_id] if row[:2] not in periods
            ] + to_insert[target_id]
    return [(employee_id, *row) for employee_id, rows in stored.items() for row in rows]


def newest_wins(periods):
    """Given one employee's periods, newest first, drop those that overlap one already retained."""
    retained = []
    for period in periods:
        if not any(periods_overlap(period, other) for other in retained):
            retained.append(period)
    return retained


def edit_distance(a, b, limit=2):
    """Return the Levenshtein distance, or ``limit + 1`` if it exceeds ``limit``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or limit == 0:
        return min(max(len(a), len(b)), limit + 1)
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return 1 + min(edit_distance(x, y, limit - 1) for x, y in suffix_pairs)


def find_one_edit_pairs(texts):
    return [(a, b) for a, b in combinations(texts, 2) if edit_distance(a, b, 1) == 1]


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())
