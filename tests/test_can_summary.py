"""The reject summary equals counts taken directly from the detailed reject rows."""

from collections import Counter, defaultdict

import pytest

from voltline.plans import can


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_summary_counts_detail_rows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    detail = [(r.stage, r.reason, r.log_id) for r in can.can_line_rejects(spark, d).collect()]
    required = can.require_columns(spark, d).collect()
    for r in required:
        if not r.accepted:
            missing = [n for n, ok in (("ID", r.has_id), ("data", r.has_data), ("Recvtime", r.has_recvtime)) if not ok]
            detail.append(("log", "log refused: header lacks " + ", ".join(missing), r.log_id))
    rows = Counter((s, reason) for s, reason, _ in detail)
    logs = defaultdict(set)
    for s, reason, log in detail:
        logs[(s, reason)].add(log)
    expected = sorted((s, reason, n, len(logs[(s, reason)])) for (s, reason), n in rows.items())
    got = sorted((r.stage, r.reason, r.n_rows, r.n_logs) for r in can.can_reject_summary(spark, d).collect())
    assert got == expected
