"""Daily rankings, worked hours and telemetry context against plain-Python models."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from voltline.operators import orders, text


def test_rank_teams(spark):
    draw = random.Random(1)
    rows = [(f"u{draw.randrange(12)}", f"t{draw.randrange(4)}", draw.choice([-3, 1, 5, 400]), draw.randrange(-2 * 86_400_000, 3 * 86_400_000)) for _ in range(150)]
    by_user, by_day, teams = defaultdict(int), defaultdict(list), defaultdict(lambda: [0, 0])
    for user, _, score, ms in rows:
        by_user[ms // 86_400_000, user] += score
    for (day, _), total in by_user.items():
        by_day[day].append(total)
    for user, team, score, ms in rows:
        day = ms // 86_400_000
        teams[day, team][2 * by_user[day, user] * len(by_day[day]) > 5 * sum(by_day[day])] += score
    expected = {k: (*v, 1 + sum(o[0] > v[0] for (d, _), o in teams.items() if d == k[0])) for k, v in teams.items()}
    got = text.rank_teams(spark.createDataFrame(rows, "user string, team string, score long, epoch_ms long")).collect()
    assert {(r["day"], r["team"]): (r["team_score"], r["removed_score"], r["rank"]) for r in got} == expected


def test_work_hours(spark):
    at = lambda d, h, m=0: datetime(2026, 3, d, h, m, tzinfo=timezone.utc)
    rows = [("a", at(1, 22), at(1, 23), 2), ("a", at(1, 22, 30), at(2, 1), 3), ("b", at(1, 5), at(1, 4), 1), ("c", at(1, 12), at(1, 12) + timedelta(days=2500), 1)]
    got = {(r["employee_id"], r["work_date"]): (r["worked_hours"], r["n_events"], r["quantity"]) for r in orders.work_hours(spark.createDataFrame(rows, "employee_id string, start_ts timestamp, end_ts timestamp, quantity long")).collect()}
    assert got["a", date(2026, 3, 1)] == (2.0, 2, 5) and got["a", date(2026, 3, 2)] == (1.0, 0, 0)
    assert got["b", date(2026, 3, 1)] == (0.0, 1, 1)
    assert len([k for k in got if k[0] == "c"]) == 2501 and got["c", date(2027, 1, 1)] == (24.0, 0, 0)
