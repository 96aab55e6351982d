"""Windows of accounts with few rows, scored where the account's rows lie."""

import pytest

from tests.models import stream_alerts_model
from tests.test_properties import _frames, _median_free, make_inputs
from vigil.operators.admission import valid_transactions
from vigil.operators.ranges import trailing_count_sum
from vigil.plans.replay import scored_window_values
from vigil.plans.reports import retention_mode_diff


def test_quiet_accounts_are_shuffled_once(spark, capsys):
    """Neither window pairs nor eviction marks go through a shuffle or a join of their own."""
    txns, rules = make_inputs(4)
    scored_window_values(*_frames(spark, txns, rules), retention="evict").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Join" not in plan


@pytest.mark.parametrize("retention", ["full", "evict"])
def test_accounts_that_go_on_in_the_next_batch(spark, retention):
    """The inputs are made up for the test."""
    txns, rules = make_inputs(6, n=300)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        got = {r.seq: r.agg_value for r in scored_window_values(*_frames(spark, txns, rules), retention=retention).collect()}
    finally:
        spark.conf.set(name, before)
    want = stream_alerts_model(txns, _median_free(rules), hold_back=False, evict=retention == "evict")
    assert got == {seq: value for seq, (value, _) in want.items()}


def test_fixed_windows_of_quiet_accounts_are_shuffled_once(spark, capsys):
    """All window lengths are counted in one pass."""
    txns, rules = make_inputs(4)
    trailing_count_sum(valid_transactions(_frames(spark, txns, rules)[0]), {"a": 10, "b": 5000}).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Join" not in plan


def test_retention_modes_are_compared_without_a_join(spark, capsys):
    """The replay with eviction carries the values of the full one along."""
    retention_mode_diff(*_frames(spark, *make_inputs(4))).explain()
    assert "Join" not in capsys.readouterr().out
