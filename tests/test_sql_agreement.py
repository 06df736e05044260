"""Every job that has SQL of its result agrees with that SQL, on regular and odd data.

Ranked pages order rows by ``(start_time, id)`` and leave rows tied on both
in any order; for those, positions are compared by that key, and full rows
are compared within each key group that the page limit does not cut.
"""

from __future__ import annotations

from collections import Counter

import pytest

from auditlake.plans import feed_jobs, log_jobs, stream_jobs
from auditlake.plans.sql import load_all
from tests.helpers import assert_same, duck_rows, spark_rows

STATEMENTS = load_all()
MODULES = (feed_jobs, log_jobs, stream_jobs)
# Ranked results whose ties on (start_time, id) may take either rank.
TIED_RANKS = {"search_calls", "keyword_search_month", "latest_calls", "next_page", "all_pages_in_order",
              "attach_raw"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _positions_and_groups(rows: Counter, cols: list[str]):
    rank_cols = [c for c in ("page", "rank") if c in cols]
    key = [cols.index("start_time"), cols.index("id")]
    rest = [i for i, c in enumerate(cols) if c not in rank_cols]
    positions = Counter()
    groups: dict = {}
    for row, n in rows.items():
        k = tuple(row[i] for i in key)
        positions[tuple(row[cols.index(c)] for c in rank_cols) + k] += n
        groups.setdefault(k, Counter())[tuple(row[i] for i in rest)] += n
    return positions, groups


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = job(name)(spark, data_dir)
    actual = spark_rows(df)
    expected = duck_rows(data_dir, STATEMENTS[name], df.columns)
    if name not in TIED_RANKS:
        assert_same(actual, expected, f"{name} on {folder}")
        return
    cols = df.columns
    a_pos, a_groups = _positions_and_groups(actual, cols)
    e_pos, e_groups = _positions_and_groups(expected, cols)
    assert_same(a_pos, e_pos, f"{name} positions on {folder}")
    last = min(e_groups) if e_groups else None
    for k, rows in e_groups.items():
        if k != last:
            assert_same(a_groups.get(k, Counter()), rows, f"{name} rows of {k} on {folder}")
