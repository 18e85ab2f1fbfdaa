"""Peaks and jumps against a plain computation, on made-up tickets and on stored ones."""

import math
from collections import Counter, defaultdict

from ticketflow.functions.calendar import event_fields, with_event_fields
from ticketflow.operators import findings, quality
from ticketflow.sources.tables import load_tables


def strength(a, b):
    return abs(a - b) / math.sqrt(a + b) if a + b else 0


def plain(series):
    """Findings of ``{officer: {month number: tickets}}``."""
    out = []
    for officer, n in series.items():
        first, last = min(n), max(n)
        years = [y for y in range(first // 12, last // 12 + 1) if y * 12 >= first and y * 12 + 11 <= last]
        total = sum(n[y * 12 + m] for y in years for m in range(12))
        for m in range(12):
            tickets = sum(n[y * 12 + m] for y in years)
            if years and tickets >= 1.2 * total / 12 - 1e-9 and strength(tickets, total / 12) > 4:
                out.append((officer, "peak", None, m + 1, tickets, total / 12))
        sums = {a: (sum(n[a + i] for i in range(12)), sum(n[a - i] for i in range(1, 13))) for a in range(first + 12, last - 10)}
        for a, (after, before) in sums.items():
            mine = strength(after, before)
            rivals = [(strength(*sums[b]), b) for b in range(a - 11, a + 12) if b in sums and b != a]
            if abs(after - before) * 5 >= before and mine > 4 and not any(s > mine or (s == mine and b < a) for s, b in rivals):
                out.append((officer, "jump", a // 12, a % 12 + 1, after, float(before)))
    return sorted(out, key=str)


def test_planted_peak_and_jump(spark):
    rows = []
    for year in (2020, 2021, 2022, 2023):
        for month in range(1, 13):
            flat, jumping = 20, 20 if (year, month) < (2022, 3) else 60
            rows += [("flat", f"{year}-{month:02}-05")] * flat + [("jumps", f"{year}-{month:02}-05")] * jumping
            rows += [("peaks", f"{year}-{month:02}-05")] * (70 if month == 12 else 10 if month != 6 else 0)
    got = findings.trend_findings(spark.createDataFrame([*rows, ("flat", "never")], "officer_id string, ticket_time string")).collect()
    assert {(r.officer_id, r.kind, r.year, r.month) for r in got if r.officer_id} == {("jumps", "jump", 2022, 3), ("peaks", "peak", None, 12)}
    assert ("jump", 2022, 3) in {tuple(r)[1:4] for r in got if r.officer_id is None}


def test_stored_tickets(spark, data_dir):
    valid = quality.valid_tickets(load_tables(spark, f"{data_dir}/sf0.01").tickets)
    ev = event_fields()
    months = with_event_fields(valid).where("event_time IS NOT NULL").select("officer_id", ev.year.alias("y"), ev.month.alias("m")).collect()
    series = defaultdict(Counter)
    for r in months:
        series[r.officer_id][r.y * 12 + r.m - 1] += 1
        series[None][r.y * 12 + r.m - 1] += 1
    got = sorted(map(tuple, findings.trend_findings(valid).collect()), key=str)
    assert got == plain(series) and got
