"""A stream that starts from the open part of stored history scores like one that saw all of it."""

import random

import numpy as np

from tests.test_stream_history import deliver, group, payment, rule
from vigil.operators.eviction import open_history
from vigil.streaming import keyed
from vigil.streaming.history import ROW

SECOND = 1_000_000
DURATION = 50


def test_open_history_scores_like_the_whole_log(spark):
    pick = random.Random(3)
    # Made-up transactions: some late, some dated after their arrival, the last ones far ahead.
    rows = []
    for k in range(1, 1_201):
        shift = pick.choice([0, 0, 0, -pick.randint(0, 90), pick.randint(1, 60), 400 if k % 97 == 0 else 0])
        rows.append(payment(k * SECOND + k, k % 3, k + shift, k % 11 + 0.25))
    stored, live, limit = rows[:900], rows[900:], rule(1, "SUM", 100.0, DURATION)
    whole, started = group(late_delivery=0), group(late_delivery=0)
    deliver(whole, [limit, *stored])
    want = deliver(whole, live)

    scored = spark.createDataFrame(
        [(r["seq"], int(r["user_id"]), r["card_type"], r["created_at"], r["amount"], DURATION) for r in stored],
        "seq bigint, user_id bigint, card_type string, created_at bigint, amount double, duration bigint",
    )
    opened = [r.asDict() for r in open_history(scored).collect()]
    assert len(opened) < 150 and any(r["waiting_duration"] for r in opened)
    pick.shuffle(opened)
    history = [
        {**payment(r["seq"], r["user_id"], r["created_at"], r["amount"], partition=-1), "kind": keyed.HISTORY_KIND, "id": None, "r_duration": r["waiting_duration"]}
        for r in opened
    ]
    got = deliver(started, [*history[:40], limit, *history[40:], *live])
    assert sorted(got) == sorted(want) and len(got) == len(live)

    def kept(scorer):
        return {user: np.frombuffer(rows, ROW)[["seq", "created", "amount"]].tolist() for user, (_, rows) in scorer.accounts.items()}

    assert kept(started) == kept(whole)
