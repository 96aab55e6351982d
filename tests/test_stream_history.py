"""The streaming step's results do not depend on delivery; all transactions are made up for the tests."""

import random
import time

import numpy as np
import pandas as pd
import pytest

from tests.models import stream_alerts_model
from vigil.functions.totals import largest_present
from vigil.streaming import history, keyed
from vigil.streaming.history import Rules, range_totals, score_account, ROW, FIRST, NEVER

SECOND = 1_000_000


class Map(dict):
    """What the step uses of a map state."""

    def getValue(self, key):
        return self.get(key)

    def updateValue(self, key, value):
        self[key] = value


class Value:
    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Handle:
    """In-memory state for one group."""

    def __init__(self):
        self.states = {}

    def getMapState(self, name, *_):
        return self.states.setdefault(name, Map())

    def getValueState(self, name, *_):
        return self.states.setdefault(name, Value())


def group(**options):
    scorer = keyed.CardScorer(**options)
    scorer.init(Handle())
    return scorer


def frame(rows):
    return pd.DataFrame(rows).reindex(columns=keyed.STEP_INPUT_COLUMNS)


def deliver(scorer, rows):
    return [r for out in scorer.handleInputRows(("gold", 0), iter([frame(rows)]), None) for r in out.itertuples(index=False)]


def payment(seq, user, created, amount, partition=0, offset=None):
    return {
        "kind": keyed.TXN_KIND, "seq": seq, "card_type": "gold", "user_id": str(user), "id": str(seq), "created_at": created,
        "amount": amount, "topic_partition": partition, "topic_offset": seq if offset is None else offset,
    }


def rule(seq, kind, limit, duration):
    return {
        "kind": keyed.RULE_KIND, "seq": seq, "card_type": "gold", "r_seq": seq, "r_type": kind, "r_amount": limit, "r_duration": duration,
        "topic_partition": 0, "topic_offset": seq,
    }


def made_up_log(pick, size):
    rows = []
    for k in range(1, size):
        shift = pick.choice([0, 0, 0, -pick.randint(0, 90), pick.randint(1, 60), 400 if k % 37 == 0 else 0])
        rows.append(payment(k * SECOND + k, k % 3, k + shift, k % 11 + 0.25, partition=k % 4))
    kinds = [("SUM", 50.0, 50), ("MAX", 10.0, 20), ("AVG", 5.0, 70), ("MAX", 9.0, 45)]
    return rows, [rule(int(size * at) * SECOND, *kind) for at, kind in zip((0.05, 0.3, 0.6, 0.8), kinds, strict=True)]


def expected(payments, rules):
    txns = [{**r, "user_id": int(r["user_id"])} for r in payments]
    changes = [{"seq": r["seq"], "card_type": "gold", "type": r["r_type"], "amount": r["r_amount"], "duration": r["r_duration"]} for r in rules]
    return stream_alerts_model(txns, changes)


@pytest.mark.parametrize("seed", range(12))
def test_any_delivery_gives_the_same_results(seed):
    pick = random.Random(seed)
    payments, rules = made_up_log(pick, 240)
    # Any order, any cut, and copies that come again later.
    records = [*payments, *rules]
    if seed % 3:
        pick.shuffle(records)
    else:
        records.sort(key=lambda r: r["seq"])
    for copy in pick.sample(records, 40):
        records.insert(pick.randint(records.index(copy) + 1, len(records)), copy)
    cuts = sorted(pick.sample(range(len(records)), pick.choice([1, 5, 60])))
    scorer, last = group(), {}
    for low, high in zip([0, *cuts], [*cuts, len(records)], strict=True):
        if records[low:high]:
            for row in deliver(scorer, records[low:high]):
                assert row.was_alert == (last[row.seq][1] if row.seq in last else False)
                last[row.seq] = (row.agg_value, row.alert)
    assert last == expected(payments, rules)


def test_state_is_read_and_written_for_many_accounts_at_once():
    class CountingMap(Map):
        calls = 0

        def getValue(self, key):
            self.calls += 1
            return super().getValue(key)

        def updateValue(self, key, value):
            self.calls += 1
            super().updateValue(key, value)

    scorer, accounts = group(), 3_000
    scorer.accounts = CountingMap()
    payments = [payment(k * SECOND, k % accounts - 5, k - k % 7, k % 11 + 0.25) for k in range(1, 3 * accounts)]
    rules = [rule(0, "SUM", 10.0, accounts + 3), rule(2 * accounts * SECOND, "MAX", 9.0, 2 * accounts)]
    half = len(payments) // 2
    rows = [*deliver(scorer, [*rules, *payments[:half]]), *deliver(scorer, payments[half:])]
    assert scorer.accounts.calls <= 2 * 2 * 2**keyed.SLOT_BITS
    assert {row.seq: (row.agg_value, row.alert) for row in rows} == expected(payments, rules)


def test_history_is_let_go_after_the_late_delivery_time():
    scorer = group(late_delivery=100 * SECOND)
    deliver(scorer, [rule(0, "SUM", 10.0, 50)])
    for k in range(1, 2000):
        deliver(scorer, [payment(k * SECOND, 1, k, 1.0)])
    (settled, history), = scorer.accounts.values()
    assert settled == 1899 * SECOND and len(history) // ROW.itemsize < 160
    (row,) = deliver(scorer, [payment(5 * SECOND + 1, 1, 5, 7.0, offset=10**12)])
    assert row.agg_value == 7.0  # too late for its own history, and no other row is scored again
    assert deliver(scorer, [payment(5 * SECOND + 1, 1, 5, 7.0, offset=10**12)]) == []


def test_range_totals_equal_plain_sums():
    pick = np.random.default_rng(4)
    for n in (1, 2, 7, 64, 100):
        places, values, peaks = pick.integers(0, 20, n), pick.integers(0, 9, (n, 2)).astype(float), pick.normal(size=n)
        low, high, bound = pick.integers(0, n + 1, 50), pick.integers(0, n + 1, 50), pick.integers(0, 25, 50)
        sums, best = range_totals(places, values, peaks, low, high, bound)
        for k in range(50):
            inside = [i for i in range(low[k], high[k]) if places[i] < bound[k]]
            assert sums[k].tolist() == values[inside].sum(axis=0).tolist()
            assert best[k] == max(peaks[inside], default=-np.inf)


@pytest.mark.parametrize("kind", ["SUM", "MAX"])
def test_time_grows_with_the_rows_of_an_account(kind):
    def seconds(n):
        pick = np.random.default_rng(1)
        rows = np.zeros(n, ROW)
        rows["seq"] = np.arange(n) * SECOND
        rows["created"] = np.arange(n) - np.where(pick.random(n) < 0.05, pick.integers(0, 300, n), 0)
        rows["amount"], rows["gone"], rows["offset"] = pick.integers(1, 9, n), NEVER, np.arange(n)
        rules = Rules(np.array([-1]), np.array([kind], object), np.array([5.0]), np.array([n // 4]))
        start = time.process_time()
        score_account(np.zeros(0, ROW), FIRST, rows, rules, keyed.LATE_DELIVERY)
        return time.process_time() - start

    seconds(1000)
    assert seconds(100_000) < 40 * seconds(10_000)


def test_largest_present_equals_plain_search():
    pick = np.random.default_rng(5)
    for n in (1, 2, 7, 64, 100):
        values, begin = pick.normal(size=n), pick.integers(0, 20, n)
        end = begin + pick.integers(0, 12, n)
        low, high, at = pick.integers(0, n + 1, 50), pick.integers(0, n + 1, 50), pick.integers(0, 32, 50)
        best = largest_present(values, begin, end, low, high, at)
        for k in range(50):
            assert best[k] == max((values[i] for i in range(low[k], high[k]) if begin[i] <= at[k] < end[i]), default=-np.inf)


def test_largest_amounts_of_a_busy_account_need_no_lists_of_rows(monkeypatch):
    """Arrivals a few seconds out of order evict rows that the next windows still reach; the payments are made up for the test."""
    def alerts(n=3000):
        pick = np.random.default_rng(2)
        rows = np.zeros(n, ROW)
        rows["seq"], rows["offset"] = np.arange(n) * SECOND // 2, np.arange(n)
        rows["created"], rows["amount"] = rows["seq"] // SECOND - pick.integers(0, 4, n), pick.random(n)
        rows["gone"], rows["settled"] = NEVER, FIRST
        rules = Rules(np.array([0]), np.array(["MAX"], object), np.array([0.5]), np.array([600]))
        return score_account(rows[:0], FIRST, rows, rules, 0)[2]["value"].tolist()

    listed = []
    plain = history._listed_values

    def counted(*columns):
        listed.append(int((columns[4] - columns[3]).sum()))
        return plain(*columns)

    monkeypatch.setattr(history, "_listed_values", counted)
    values = alerts()
    assert sum(listed) == 0
    monkeypatch.setattr(history, "_summed_values", plain)
    assert values == alerts()
