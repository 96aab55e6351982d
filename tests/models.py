"""Brute-force models of the jobs' results, for checking them on small inputs."""

from __future__ import annotations

import math
from collections import defaultdict


def stream_alerts_model(
    txns: list[dict], rules: list[dict], fixed: dict | None = None, hold_back: bool = True, evict: bool = True
) -> dict[int, tuple]:
    """seq -> (agg_value, alerts) for every scored transaction, straight from the definition.

    ``txns`` and ``rules`` are decoded rows; ``fixed`` maps card_type to one
    rule applied to all.  Window of a: admitted rows b of the key with b.seq
    <= a.seq, created_at within a's window, not evicted by an admitted c with
    b.seq <= c.seq < a.seq and b.created_at < c.created_at - d(c) (a
    future-dated c only counts when a arrives at or after c.created_at).
    """
    by_card = defaultdict(list)
    for r in sorted(rules, key=lambda r: r["seq"]):
        by_card[r["card_type"]].append(r)

    def rule_of(t):
        if fixed is not None:
            return fixed.get(t["card_type"])
        best = None
        for r in by_card.get(t["card_type"], []):
            if r["seq"] <= t["seq"]:
                best = r
            else:
                break
        return best

    admitted = []
    for t in sorted(txns, key=lambda t: t["seq"]):
        r = rule_of(t)
        if r is not None:
            admitted.append({**t, "d": int(r["duration"]), "type": r["type"], "limit": float(r["amount"])})
    keys = defaultdict(list)
    for t in admitted:
        keys[(t["user_id"], t["card_type"])].append(t)
    out = {}
    for rows in keys.values():
        for i, a in enumerate(rows):
            a_sec = a["seq"] // 1_000_000
            window = []
            for j in range(i + 1):
                b = rows[j]
                if not (a["created_at"] - a["d"] <= b["created_at"] <= a["created_at"]):
                    continue
                evicted = False
                for k in range(j, i if evict else j):
                    c = rows[k]
                    if b["created_at"] < c["created_at"] - c["d"]:
                        future = c["created_at"] > c["seq"] // 1_000_000
                        if not hold_back or not future or a_sec >= c["created_at"]:
                            evicted = True
                            break
                if not evicted:
                    window.append(float(b["amount"]))
            whole = sum(math.floor(x) for x in window)
            frac = math.fsum(x - math.floor(x) for x in window)
            total = whole + frac
            if a["type"] == "SUM":
                v = total
            elif a["type"] == "MAX":
                v = max(max(window), 0.0)
            else:
                v = total / len(window)
            out[a["seq"]] = (v, v >= a["limit"])
    return out


def window_rows_model(rows: list[dict], length: int) -> dict[int, tuple[int, float]]:
    """seq -> (count, exact sum) of rows of the same key with seq <= and created_at within ``length``."""
    keys = defaultdict(list)
    for r in rows:
        keys[(r["user_id"], r["card_type"])].append(r)
    out = {}
    for group in keys.values():
        for a in group:
            inside = [float(b["amount"]) for b in group
                      if b["seq"] <= a["seq"] and a["created_at"] - length <= b["created_at"] <= a["created_at"]]
            whole = sum(math.floor(x) for x in inside)
            out[a["seq"]] = (len(inside), whole + math.fsum(x - math.floor(x) for x in inside))
    return out


def retained_model(rows: list[dict], rules: list[dict]) -> set[int]:
    """seqs of admitted rows no later admitted row of the key has evicted."""
    scored = stream_alerts_model(rows, rules, evict=False)
    by_card = defaultdict(list)
    for r in sorted(rules, key=lambda r: r["seq"]):
        by_card[r["card_type"]].append(r)

    def duration(t):
        d = None
        for r in by_card.get(t["card_type"], []):
            if r["seq"] <= t["seq"]:
                d = r["duration"]
        return d

    admitted = [t for t in rows if t["seq"] in scored]
    keep = set()
    for b in admitted:
        if not any(c["user_id"] == b["user_id"] and c["card_type"] == b["card_type"] and c["seq"] >= b["seq"]
                   and b["created_at"] < c["created_at"] - duration(c) for c in admitted):
            keep.add(b["seq"])
    return keep
