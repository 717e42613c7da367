import datetime as dt
import os
import random

import pytest

import brute
from landfall.operators import lifecycle as lc
from landfall.plans import lifecycle as plans
from landfall.session import AS_OF
from landfall.sources import tables

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def t(sec):
    return T0 + dt.timedelta(seconds=sec)


# Attempt logs made up for the test: stale outcomes, budgets, retries, double success.
ODD_ATTEMPTS = [
    (1, "f1", t(1), "CLAIM", None, None),
    (2, "f1", t(2), "FAILURE", "GEOCODE_UNAVAILABLE", t(1)),
    (3, "f1", t(3), "CLAIM", None, None),
    (4, "f1", t(4), "FAILURE", "UNEXPECTED_ERROR", t(1)),      # stale: ignored
    (5, "f1", t(5), "RECLAIM", "WORKER_CRASHED", t(3)),
    (6, "f1", t(6), "CLAIM", None, None),
    (7, "f1", t(7), "SUCCESS", None, t(1)),                    # stale success still counts
    (8, "f1", t(8), "RETRY", None, None),                      # ignored once READY
    (9, "f2", t(1), "CLAIM", None, None),
    (10, "f2", t(2), "FAILURE", "SCHEMA_VALIDATION_FAILED", t(1)),
    (11, "f2", t(3), "RETRY", None, None),
    (12, "f2", t(4), "CLAIM", None, None),
    (13, "f2", t(5), "FAILURE", "UNEXPECTED_ERROR", t(4)),
    (14, "f3", t(1), "FAILURE", "UNEXPECTED_ERROR", None),     # no claim: ignored
    (15, "f3", t(2), "CLAIM", None, None),
    (16, "f3", t(3), "RETRY", None, None),
    (17, "f3", t(4), "FAILURE", "UNEXPECTED_ERROR", t(2)),     # after retry: not processing
] + [(100 + 2 * i + j, "f4", t(10 * i + j), k, c, t(10 * i) if j else None)
     for i in range(5) for j, (k, c) in enumerate([("CLAIM", None), ("FAILURE", "GEOCODE_UNAVAILABLE")])]


@pytest.fixture(scope="module")
def odd_attempts(spark):
    return spark.createDataFrame(
        ODD_ATTEMPTS, "attempt_id long, form_id string, ts timestamp, kind string, error_code string, claimed_at timestamp")


def _expected(rows):
    by_form = {}
    for r in sorted(rows, key=lambda r: r.attempt_id):
        by_form.setdefault(r.form_id, []).append((r.attempt_id, r.kind, r.error_code, r.ts, r.claimed_at))
    return {f: brute.fold_form(v) for f, v in by_form.items()}


def _frames(spark, data_root, odd):
    return [odd] + [tables.form_attempts(spark, os.path.join(data_root, d)) for d in ("sf0.001", "sf0.01", "odd")]


def test_replay_matches_sequential_fold(spark, data_root, odd_attempts):
    for df in _frames(spark, data_root, odd_attempts):
        want = _expected(df.collect())
        got = {r.attempt_id: (r.status_after, r.attempts_after, r.error_after, r.counted)
               for r in lc.replay(df).collect()}
        for f, (per_row, _) in want.items():
            for aid, status, attempts, err, counted in per_row:
                assert got[aid] == (status, attempts, err, counted), (f, aid)


def test_transitions_chain(spark, odd_attempts):
    rows = sorted(lc.transitions(odd_attempts).collect(), key=lambda r: r.attempt_id)
    prev = {}
    for r in rows:
        assert (r.status_before, r.attempts_before) == prev.get(r.form_id, ("PENDING", 0))
        prev[r.form_id] = (r.status_after, r.attempts_after)
    final = {r.form_id: (r.status_after, r.attempts_after) for r in rows}
    assert final["f1"] == ("READY", 2)
    assert final["f2"] == ("PENDING", 1)
    assert final["f3"] == ("PENDING", 0)
    assert final["f4"] == ("DEAD_LETTER", 5)


def test_fold_includes_forms_without_attempts(spark, small_dir):
    held = tables.held_forms(spark, small_dir)
    folded = plans.lifecycle_fold(spark, small_dir)
    assert folded.count() == held.count()
    want = _expected(lc.up_to(tables.form_attempts(spark, small_dir), AS_OF).collect())
    for r in folded.collect():
        if r.form_id in want:
            status, attempts, err, _ = want[r.form_id][1]
            assert (r.status, r.attempts, r.last_error_code) == (status, attempts, err)
        else:
            assert (r.status, r.attempts, r.last_error_code) == ("PENDING", 0, None)


def test_backoff_bounds(spark, small_dir):
    for r in plans.backoff_delay(spark, small_dir).collect():
        assert r.base_ms <= r.delay_ms <= round(1.25 * r.base_ms)
        assert 1000 <= r.base_ms <= 300000


def test_due_forms_rank_is_dense_and_ordered(spark, data_root):
    rows = plans.due_forms(spark, os.path.join(data_root, "sf0.01")).collect()
    rows.sort(key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.next_attempt_at, r.form_id) for r in rows]
    assert keys == sorted(keys)


def test_handoff_limit_and_disjoint_second_call(spark, small_dir):
    with pytest.raises(ValueError):
        plans.bot_handoff(spark, small_dir, limit=0)
    with pytest.raises(ValueError):
        plans.bot_handoff(spark, small_dir, limit=101)
    first = plans.bot_handoff(spark, small_dir, limit=3)
    ids = {r.form_id for r in first.collect()}
    second = plans.bot_handoff(spark, small_dir, limit=3, handoff_log=first.select("form_id"))
    assert ids.isdisjoint({r.form_id for r in second.collect()})


def test_retry_selection_matches_rules(spark, data_root):
    import bisect
    d = os.path.join(data_root, "sf0.1")
    held = tables.held_forms(spark, d).collect()
    steps = {}
    for f, (per_row, _) in _expected(tables.form_attempts(spark, d).collect()).items():
        steps[f] = per_row
    ts_of = {r.attempt_id: r.ts for r in tables.form_attempts(spark, d).select("attempt_id", "ts").collect()}

    def state_at(form_id, when):
        rows = steps.get(form_id, [])
        times = [ts_of[a] for a, *_ in rows]
        i = bisect.bisect_left(times, when)
        if i == 0:
            return "PENDING", 0, None
        _, status, attempts, err, _ = rows[i - 1]
        return status, attempts, err

    want = set()
    for q in tables.retry_requests(spark, d).collect():
        chosen = []
        for h in sorted(held, key=lambda h: (h.received_at, h.form_id)):
            if q.form_ids is not None and h.form_id not in q.form_ids:
                continue
            if q.session_ids is not None and h.session_id not in q.session_ids:
                continue
            status, attempts, err = state_at(h.form_id, q.requested_at)
            if status == "READY" or (q.statuses is not None and status not in q.statuses):
                continue
            chosen.append((q.request_id, h.form_id, status, attempts, err))
        want.update(chosen[:1000])
    got = {(r.request_id, r.form_id, r.previous_status, r.previous_attempts, r.kept_error_code)
           for r in plans.retry_request_apply(spark, d).collect()}
    assert got == want


def test_a_failure_without_a_code_is_retried_after_a_delay(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(1, "f", at, "CLAIM", None, None), (2, "f", at + dt.timedelta(seconds=5), "FAILURE", None, at)]
    attempts = spark.createDataFrame(rows, "attempt_id long, form_id string, ts timestamp, kind string, error_code string, claimed_at timestamp")
    last = lc.replay(attempts).filter("attempt_id = 2").first()
    assert last.next_due_after >= at + dt.timedelta(seconds=6)
