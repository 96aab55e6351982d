"""Case building, re-delivery impact and window cost against plain loops over the stored logs."""

from collections import defaultdict

import pytest

from vigil.plans import jobs, reports
from vigil.plans.replay import scored_window_values
from vigil.sources.tables import logs_from_dir


@pytest.fixture(scope="module")
def logs(spark, sf_tiny):
    return logs_from_dir(spark, sf_tiny)


@pytest.fixture(scope="module")
def scored(logs):
    return sorted(scored_window_values(*logs).collect(), key=lambda r: r.seq)


def test_alert_cases_end_after_a_quiet_hour(spark, sf_tiny, scored):
    cases, last = {}, {}
    for row in scored:
        if row.agg_value >= row.rule_amount:
            before = last.get(row.user_id)
            first = before[0] if before and row.seq - before[1] <= 3_600_000_000 else row.seq
            last[row.user_id] = (first, row.seq)
            cases.setdefault((row.user_id, first), []).append(row)
    found = {(r.user_id, r.first_seq): r for r in jobs.alert_cases(spark, sf_tiny).collect()}
    assert found.keys() == cases.keys() and any(len(c) > 1 for c in cases.values())
    for key, case in cases.items():
        row = found[key]
        assert (row.last_seq, row.alerts, row.card_types) == (case[-1].seq, len(case), len({r.card_type for r in case}))
        assert row.total_amount == pytest.approx(sum(r.amount for r in case))


def test_window_cost_adds_up_the_windows(spark, sf_tiny, scored):
    windows = defaultdict(list)
    for row in scored:
        windows[row.user_id, row.card_type].append(row.window_rows)
    found = {(r.user_id, r.card_type): (r.scored, r.window_pairs, r.max_window_rows) for r in jobs.hot_key_window_cost(spark, sf_tiny).collect()}
    assert found == {key: (len(w), sum(w), max(w)) for key, w in windows.items()}


def test_redelivery_impact_compares_two_replays(spark, sf_tiny, logs, scored):
    txns, rules = logs
    seen, copies = set(), set()
    for row in sorted(txns.collect(), key=lambda r: r.seq):
        content = tuple(map(str, row[1:]))
        if row.id is not None and content in seen:
            copies.add(row.seq)
        seen.add(content)
    kept = txns.where(~txns.seq.isin(list(copies)))
    assert reports.without_redeliveries(txns).count() == kept.count()
    once = {r.seq: r.agg_value >= r.rule_amount for r in scored_window_values(kept, rules).collect()}
    wanted = {r.seq: r.seq in copies for r in scored if (r.agg_value >= r.rule_amount) != once.get(r.seq, False)}
    assert {r.seq: r.is_copy for r in jobs.redelivery_alert_impact(spark, sf_tiny).collect()} == wanted and wanted
