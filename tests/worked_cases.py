"""Small scenarios with known results, written compactly.

Input is in arrival order.  ``R(type,limit,duration[,card])`` is a rule
change and ``T(amount@created_at[,user|card])`` a transaction; the default
account is 1 and the default card type GREEN.  Expected values list each
transaction's aggregate in order: ``!`` marks an alert and ``-`` a
transaction dropped for having no rule.  ``full`` never evicts history;
``evict`` drops it the way the streaming job does.
"""

from __future__ import annotations

import re

# name: (input, full, evict)
CASES = {
    "G01": ("R(MAX,100.15,86400) T(100.15@1726156083)", "100.1500015258789!", None),
    "G02": ("R(SUM,100,10) T(60@100) T(40@110) T(10@111)", "60 100! 50", None),
    "G03": ("R(SUM,100,10) T(40@100) T(40@100) T(40@100)", "40 80 120!", None),
    "G04": ("T(90@100) R(SUM,100,10) T(20@101)", "- 20", None),
    "G05": ("R(AVG,50,10) T(20@100) T(80@101) T(-10@102)", "20 50! 30", None),
    "G06": ("R(MAX,100,10) T(150@100) T(1@105) T(1@111)", "150! 150! 1", None),
    "G07": ("R(MAX,0,10) T(-5@100)", "0!", None),
    "G08": ("R(sum,50,10) T(40@100) T(40@101)", "40 40", None),
    "G09": ("R(SUM,100,10) T(60@100) R(MAX,50,10) T(10@101)", "60 60!", None),
    "G10": ("R(SUM,100,10) T(70@105) T(50@100) T(1@106)", "70 50 121!", None),
    "G11": ("R(SUM,100,10) T(60@100) T(1@200) T(50@105)", "60 1 110!", "60 1 50"),
    "G12": ("R(SUM,100,10) T(60@100) T(10@120) R(SUM,100,60) T(40@125)", "60 10 110!", "60 10 50"),
    "G13": ("R(SUM,100,0) T(60@100) T(40@100) T(40@101)", "60 100! 40", None),
    "G14": ("R(SUM,0.3,10) T(0.1@100) T(0.2@101)", "0.10000000149011612 0.30000000447034836", None),
    "G15": (
        "R(SUM,100,10) R(SUM,100,10,BLUE) T(60@100) T(60@101,user2) T(60@102,BLUE) T(60@103,BLACK)",
        "60 60 60 -",
        None,
    ),
    "G16": ("R(SUM,100,10) T(60@100) T(1@110) T(40@110)", "60 61 101!", None),
}

# Arrival seconds start here, after every event time of the scenarios.
ARRIVAL_BASE_S = 2_000_000_000

TOKEN = re.compile(r"([RT])\(([^)]*)\)")


def parse(case: str, text: str, offset: int = 0, suffix: str = ""):
    """Rule and transaction rows of one scenario; seq counts arrivals from ``offset``."""
    rules, txns = [], []
    for i, (kind, body) in enumerate(TOKEN.findall(text)):
        seq = (ARRIVAL_BASE_S + offset + i) * 1_000_000
        parts = body.split(",")
        if kind == "R":
            card = parts[3] if len(parts) > 3 else "GREEN"
            rules.append({"seq": seq, "type": parts[0], "amount": float(parts[1]), "duration": int(parts[2]), "card_type": card + suffix})
        else:
            amount, created = parts[0].split("@")
            user, card = 1, "GREEN"
            for extra in parts[1:]:
                if extra.startswith("user"):
                    user = int(extra[4:])
                else:
                    card = extra
            txns.append({"seq": seq, "id": offset + i, "user_id": user, "receiver": 0, "amount": float(amount),
                         "created_at": int(created), "card_type": card + suffix})
    return rules, txns


def expected(text: str) -> list[tuple[float | None, bool]]:
    """(aggregate or None when dropped, alerts) per transaction."""
    out = []
    for token in text.split():
        if token == "-":
            out.append((None, False))
        else:
            out.append((float(token.rstrip("!")), token.endswith("!")))
    return out
