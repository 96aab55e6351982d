"""Windows of busy accounts, whose arrivals are scored in pieces; the payments are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.test_properties import _frames, make_inputs
from vigil.functions.scalars import window_start
from vigil.operators import ranges
from vigil.operators.accounts import windows_by_account
from vigil.operators.admission import scored_transactions
from vigil.operators.windows import with_band
from vigil.plans.replay import scored_window_values, window_values
from vigil.plans.revision import late_alert_revision


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(ranges, "PIECE_ROWS", 7)


def test_pieces_give_the_totals_of_whole_accounts(spark, small_pieces):
    rows = with_band(scored_transactions(*_frames(spark, *make_inputs(6, n=300))))
    rows = rows.withColumns({"_own": window_start(F.col("created_at"), F.col("duration")), "_short": F.col("created_at") - 1})
    whole = windows_by_account(rows, ["_own", "_short"], late=True)
    pieces = ranges.windows_by_piece(rows, ["_own", "_short"], late=True, chunk_us=2_000_000)
    assert ranges._in_pieces(rows, ranges.KEY, 2_000_000).agg(F.max("_piece")).first()[0] > 2
    assert pieces.columns == whole.columns
    assert sorted(map(str, pieces.collect())) == sorted(map(str, whole.collect()))


def test_pieces_evict_like_whole_accounts(spark, small_pieces):
    scored = scored_transactions(*_frames(spark, *make_inputs(4, n=300)))
    whole, pieces = (
        {r.seq: (r.window_rows, r.window_first, r.agg_value) for r in window_values(scored, "evict", method=method, chunk=2_000_000).collect()}
        for method in ("pairs", "ranges")
    )
    assert pieces == whole


def test_a_busy_account_is_shuffled_once(spark, capsys):
    """Its rows enter one piece each, not a block for each size, and no join by seq brings their totals back."""
    scored_window_values(*_frames(spark, *make_inputs(4)), method="ranges").explain()
    plan = capsys.readouterr().out
    assert "_level" not in plan and "hashpartitioning(seq" not in plan and "hashpartitioning(probe_id" not in plan


def test_late_rows_are_counted_with_the_windows(spark, capsys):
    """One pass finds the window of each transaction and what came late for it."""
    late_alert_revision(*_frames(spark, *make_inputs(4))).explain()
    assert "hashpartitioning(seq" not in capsys.readouterr().out
