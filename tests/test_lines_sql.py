"""Line jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tripline.plans import lines as LN

CASES = [
    (LN.gate_feed_status, LN.GATE_FEED_STATUS_SQL),
    (LN.feed_fetch_timeliness, LN.FEED_FETCH_TIMELINESS_SQL),
    (LN.lines_required_violations, LN.LINES_REQUIRED_VIOLATIONS_SQL),
    (LN.latest_line_per_key, LN.LATEST_LINE_PER_KEY_SQL),
    (LN.duplicate_line_keys, LN.DUPLICATE_LINE_KEYS_SQL),
    (LN.dedupe_transit_lines, LN.DEDUPE_TRANSIT_LINES_SQL),
    (LN.line_snapshot_diff, LN.LINE_SNAPSHOT_DIFF_SQL),
    (LN.line_history_scd2, LN.LINE_HISTORY_SCD2_SQL),
    (LN.stale_lines, LN.STALE_LINES_SQL),
    (LN.lines_by_owner_type, LN.LINES_BY_OWNER_TYPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_line_job_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, root), root, sql)
