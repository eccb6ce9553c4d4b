import re
from collections import Counter, defaultdict
from datetime import datetime

from voltline.operators import can, log_types
from voltline.plans import can as plans
from voltline.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"


def kinds(text):
    """All types a value has."""
    found = {"string"}
    if re.fullmatch(r"[+-]?[0-9]+", text, re.A) and -(2**63) <= int(text) < 2**63:
        found.add("bigint")
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text, re.A):
        found.add("double")
    m = re.fullmatch(r"(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(\.\d{1,9})?", text, re.A)
    if m:
        try:
            datetime.fromisoformat(f"{m[1]} {m[2]}")
            found.add("timestamp")
        except ValueError:
            pass
    return found


def expected(lines):
    logs, columns = defaultdict(dict), {}
    for r in lines:
        if r["line"]:
            logs[r["log_id"]][r["line_no"]] = r["line"]
    for log, rows in logs.items():
        header, *body = [rows[n].split(",") for n in sorted(rows)]
        for i, name in enumerate(header):
            values = [f[i].strip(SPACE) for f in body if i < len(f)]
            values = [v for v in values if v not in ("", "NaT")]
            own = next((t for t in log_types.TYPES if all(t in kinds(v) for v in values)), None) if values else None
            columns[log, i] = (name.replace(" ", ""), own, values)
    votes = defaultdict(Counter)
    for name, own, _ in columns.values():
        if own:
            votes[name][own] += 1
    usual = {n: max(c, key=lambda t: (c[t], log_types.TYPES.index(t))) for n, c in votes.items()}
    return {k: (n, own, len(v), usual.get(n), sum(usual[n] not in kinds(x) for x in v)) for k, (n, own, v) in columns.items()}


def test_types_of_all_logs(spark, odd_dir):
    report = plans.log_types_job(spark, odd_dir).collect()
    found = {(r["log_id"], r["position"]): tuple(r)[2:] for r in report}
    assert len(found) == len(report) and found == expected(read_table(spark, odd_dir, "can_lines").collect())
    assert spark.table("can_log_misfits").count() == sum(r["n_misfits"] for r in report)
    assert spark.table("typed_can_logs").count() > 0


def test_logs_that_disagree(spark):
    texts = {
        "a": ["n, t ,N", "1,2026-01-02 03:04:05,x", " 2 ,NaT,", "", "3"],
        "b": ["n,t,n", "1.5,2026-13-02 03:04:05,7", "99999999999999999999,2026-01-02T03:04:05.5,8,extra"],
        "c": ["n,t", "4,2026-01-02 03:04:05", "five,"],
        "d": ["n", "-6"],
        "e": [""],
        "f": ["alone"],
    }
    rows = [(log, i, line) for log, lines in texts.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "log_id string, line_no long, line string")
    headers = can.headers(lines)
    body = log_types.data_lines(lines, headers)
    report = log_types.column_types(body, headers).collect()
    found = {(r["log_id"], r["position"]): tuple(r)[2:] for r in report}
    assert found == expected([dict(zip(("log_id", "line_no", "line"), r)) for r in rows])
    assert found["c", 0] == ("n", "string", 2, "bigint", 1) and found["f", 0] == ("alone", None, 0, None, 0)

    table = log_types.typed_rows(body, {"n": "bigint", "t": "timestamp"})
    assert dict(table.dtypes)["n"] == "bigint" and dict(table.dtypes)["t"] == "timestamp"
    by_line = {(r["log_id"], r["line_no"]): r for r in table.collect()}
    assert len(by_line) == 8 and by_line["a", 2]["n"] == 2 and by_line["a", 4]["t"] is None
    assert [tuple(m) for m in by_line["b", 1]["misfits"]] == [("n", "1.5"), ("t", "2026-13-02 03:04:05")]
    assert [tuple(m) for m in by_line["a", 1]["others"]] == [("N", "x")]


def test_table_names_never_clash():
    assert log_types.table_names(["ID", "id", "", "log_id", "a b"]) == {"": "unnamed", "ID": "id", "a b": "a_b", "id": "id_2", "log_id": "log_id_2"}
