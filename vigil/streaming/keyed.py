"""Per-account history and live rules on a stream, with ``transformWithStateInPandas``.

Rules must reach every account of their card type the moment they arrive, while
history is kept per (user_id, card_type).  Spark has no broadcast state, so
transactions are grouped by ``(card_type, shard)`` with ``shard =
pmod(xxhash64(user_id), shards)``, and each rule change is copied to all
shards of its card type.  A group's state holds the versions of the rule, the last
offset seen of each topic partition, and the histories of its accounts in a map with at most
``2 ** SLOT_BITS`` entries. A micro-batch reads and writes only the entries of the accounts that it
touches, and scores all these accounts together: one entry or call for each account would cost far
more than the few payments that most accounts have.

Semantics per transaction ``t``, in the order of arrival (seq):

* no rule that arrived before it: dropped, never counted;
* scored over the rows of its account that arrived no later than ``t``, with ``created_at``
  in ``[t.created_at - duration, t.created_at]``;
* afterwards rows older than ``t.created_at - duration`` are evicted;
  when ``t`` is dated after its own arrival second the eviction waits until a
  later transaction of the account arrives at or after ``t.created_at`` (the
  event-time timer cannot fire before the watermark reaches it), and then
  only touches rows that arrived no later than ``t``.

Results do not depend on how records fall into micro-batches. Evicted rows are kept until
the account's newest arrival is ``LATE_DELIVERY`` after their eviction. Within that time, a
transaction or rule that is delivered late is scored with the history of its own arrival, and later
transactions whose result it changes are returned again. A transaction delivered later than that is
scored with what is still there and changes no other. A record seen before (same partition
and offset) counts once.

A group can start with history worked out beforehand. These rows go straight into
the state and are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vigil.functions.scalars import MICROS_PER_SECOND
from vigil.streaming.history import FIRST, NEVER, ROW, Rules, gone_from, score_account

# Only this state store keeps the entries of a map apart; its changelog holds what a micro-batch wrote.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LATE_DELIVERY = 3600 * MICROS_PER_SECOND
# Accounts of a group are spread over this many entries of its state, as a power of two.
SLOT_BITS = 6

RULE_KIND = 0
TXN_KIND = 1
HISTORY_KIND = 2

DEFAULT_SHARDS = 64

# Rows entering the stateful step.
STEP_INPUT_COLUMNS = [
    "kind",
    "seq",
    "card_type",
    "shard",
    "user_id",
    "id",
    "created_at",
    "amount",
    "r_seq",
    "r_type",
    "r_amount",
    "r_duration",
    "topic_partition",
    "topic_offset",
]

SCORED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("user_id", LongType()),
        StructField("card_type", StringType()),
        StructField("window_type", StringType()),
        StructField("agg_value", DoubleType()),
        StructField("rule_amount", DoubleType()),
        StructField("rule_seq", LongType()),
        StructField("alert", BooleanType()),
        # Whether an earlier result of the same transaction, which this one replaces, was an alert.
        StructField("was_alert", BooleanType()),
        StructField("topic_partition", IntegerType()),
        StructField("topic_offset", LongType()),
    ]
)


def _rows(frame: pd.DataFrame) -> np.ndarray:
    """History rows of transactions."""
    rows = np.zeros(len(frame), ROW)
    for name, column in (("seq", "seq"), ("created", "created_at"), ("amount", "amount"), ("partition", "topic_partition"), ("offset", "topic_offset")):
        rows[name] = frame[column].to_numpy(ROW[name])
    rows["user"] = frame["user_id"].astype(np.int64).to_numpy()
    rows["has_id"] = frame["id"].notna().to_numpy()
    rows["id"] = frame["id"].fillna("0").astype(np.int64).to_numpy()
    rows["gone"], rows["settled"] = NEVER, FIRST
    return rows


def _slots(users: np.ndarray) -> np.ndarray:
    """The state entry of each account."""
    return ((users.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class CardScorer(StatefulProcessor):
    """Scores the transactions of one (card_type, shard) group."""

    def __init__(self, fixed: bool = False, late_delivery: int = LATE_DELIVERY):
        self.fixed, self.late_delivery = fixed, late_delivery

    def init(self, handle) -> None:
        rules = "newest bigint, seq array<bigint>, type array<string>, amount array<double>, duration array<bigint>"
        self.rules = handle.getValueState("rules", rules)
        self.positions = handle.getMapState("positions", "topic_partition int", "topic_offset bigint")
        self.accounts = handle.getMapState("accounts", "slot bigint", "settled bigint, history binary")

    def close(self) -> None:
        pass

    def _histories(self, slots: list[int]) -> tuple[int, np.ndarray]:
        """The rows of all accounts in some entries, and the latest arrival up to which results are final."""
        known = [entry for slot in slots if (entry := self.accounts.getValue((slot,)))]
        return max((entry[0] for entry in known), default=FIRST), np.frombuffer(b"".join(bytes(entry[1]) for entry in known), ROW)

    def _keep(self, slots: list[int], rows: np.ndarray) -> None:
        """Write the entries anew with the rows of their accounts."""
        of = _slots(rows["user"])
        order = np.argsort(of, kind="stable")
        rows, ends = rows[order], np.searchsorted(of[order], slots, "right")
        for slot, begin, end in zip(slots, np.searchsorted(of[order], slots, "left"), ends, strict=True):
            own = rows[begin:end]
            self.accounts.updateValue((slot,), (int(own["settled"].max(initial=FIRST)), own.tobytes()))

    def _start_with(self, stored: pd.DataFrame) -> None:
        """Fill accounts with rows of stored logs; ``r_duration`` is set where a row's eviction still waits."""
        rows = _rows(stored)
        duration = stored["r_duration"].to_numpy(np.float64, na_value=np.nan)
        waits = ~np.isnan(duration)
        rows["gone"] = gone_from(rows, rows[waits], duration[waits].astype(np.int64))
        rows = rows[np.lexsort((rows["seq"], rows["user"]))]
        _, begin, account = np.unique(rows["user"], return_index=True, return_inverse=True)
        rows["settled"] = np.maximum.reduceat(rows["seq"], begin)[account]
        self._keep(np.unique(_slots(rows["user"])).tolist(), rows)

    def _change_rules(self, changes: pd.DataFrame, newest: int) -> tuple[Rules, int]:
        """The rule's versions with the changes, and the first arrival already scored that they concern."""
        state = self.rules.get() if self.rules.exists() else None
        versions = dict(zip(state[1], zip(state[2], state[3], state[4], strict=True), strict=True)) if state else {}
        before = int(state[0]) if state else FIRST
        late = NEVER
        for row in changes.itertuples(index=False):
            version = (row.r_type, float(row.r_amount), int(row.r_duration))
            if versions.get(int(row.r_seq)) != version:
                versions[int(row.r_seq)] = version
                late = min(late, int(row.r_seq))
        if self.fixed and len(versions) > 1:
            versions = {max(versions): versions[max(versions)]}
        seqs = sorted(versions)
        columns = [[versions[seq][k] for seq in seqs] for k in range(3)]
        self.rules.update((max(before, newest), seqs, *columns))
        rules = Rules(np.array(seqs, np.int64), np.array(columns[0], object), np.array(columns[1], float), np.array(columns[2], np.int64), self.fixed)
        return rules, late if late <= before and not self.fixed else NEVER

    def _unseen(self, rows: np.ndarray, history: np.ndarray, settled: int, last: dict[int, int]) -> np.ndarray:
        """The rows that are no copies: beyond the partition's last offset, or late and not in the history."""
        repeated = rows["offset"] <= np.array([last.get(p, -1) for p in rows["partition"].tolist()], np.int64)
        if not repeated.any():
            return rows
        known = set(zip(history["partition"].tolist(), history["offset"].tolist(), strict=True))
        final = dict(zip(history["user"].tolist(), history["settled"].tolist(), strict=True)) if rows["seq"].min() <= settled else {}
        copies = [
            again and (seq <= final.get(user, FIRST) or (partition, offset) in known)
            for again, user, seq, partition, offset in zip(
                repeated.tolist(), *(rows[c].tolist() for c in ("user", "seq", "partition", "offset")), strict=True
            )
        ]
        return rows[~np.array(copies)]

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        stored = batch["kind"] == HISTORY_KIND
        if stored.any():
            self._start_with(batch[stored])
            batch = batch[~stored]
        batch = batch.drop_duplicates(subset=["kind", "topic_partition", "topic_offset"])
        txns = batch[batch["kind"] == TXN_KIND]
        new = _rows(txns)
        changes = txns[txns["r_seq"].notna()].head(1) if self.fixed else batch[batch["kind"] == RULE_KIND]
        rules, late = self._change_rules(changes, int(new["seq"].max(initial=FIRST)))
        newest = {int(p): int(new["offset"][new["partition"] == p].max()) for p in np.unique(new["partition"])}
        last = {p: known[0] for p in newest if (known := self.positions.getValue((p,)))}
        touched = set(_slots(new["user"]).tolist())
        if late < NEVER:
            touched |= {int(slot[0]) for slot in list(self.accounts.keys())}
        slots = sorted(touched)
        settled, history = self._histories(slots)
        new = self._unseen(new, history, settled, last)
        reported = new[:0]
        if len(new) or late < NEVER:
            concerned = np.isin(history["user"], new["user"]) | (late < NEVER)
            rows, _, reported, before = score_account(history[concerned], settled, new, rules, self.late_delivery, late)
            self._keep(slots, np.concatenate([history[~concerned], rows]))
        for p in newest:
            self.positions.updateValue((p,), (max(last.get(p, -1), newest[p]),))
        if len(reported):
            yield self._results(key[0], rules, reported, before)

    def _results(self, card_type: str, rules: Rules, rows: np.ndarray, before: np.ndarray) -> pd.DataFrame:
        which = np.searchsorted(rules.seq, rows["rule_seq"])
        ids = rows["id"].astype(str).astype(object)
        ids[~rows["has_id"]] = None
        values = (
            rows["seq"], ids, rows["user"], card_type, rules.kind[which], rows["value"], rules.limit[which], rows["rule_seq"], rows["alert"],
            before, rows["partition"], rows["offset"],
        )
        return pd.DataFrame(dict(zip(SCORED_SCHEMA.names, values, strict=True)))


def step_input(
    txns: DataFrame, rules: DataFrame | None, shards: int = DEFAULT_SHARDS, fixed_rules: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Union decoded transactions and rule changes into the stateful step's input.

    ``rules`` (live rule changes, copied to every shard) or ``fixed_rules``
    (one rule per card type joined to each transaction; a small table whose
    size is bounded by the rule log) must be given. ``history`` holds the rows
    that accounts start with (``open_history``).
    """
    shard = F.pmod(F.xxhash64(F.col("user_id")), F.lit(shards)).cast("int")
    t = txns.select(
        F.lit(TXN_KIND).alias("kind"),
        "seq",
        "card_type",
        shard.alias("shard"),
        # Ids travel as text: pandas would turn nullable 64-bit integers into doubles.
        F.col("user_id").cast("string").alias("user_id"),
        F.col("id").cast("string").alias("id"),
        "created_at",
        F.col("amount").cast("double").alias("amount"),
        "topic_partition",
        "topic_offset",
    )
    if fixed_rules is not None:
        fixed = fixed_rules.select(
            F.col("card_type").alias("_card"),
            F.col("seq").alias("r_seq"),
            F.col("type").alias("r_type"),
            F.col("amount").cast("double").alias("r_amount"),
            F.col("duration").cast("long").alias("r_duration"),
        )
        # Null-safe, so that Spark adds no filter on the card type below the watermark.
        t = t.join(fixed, t["card_type"].eqNullSafe(fixed["_card"]), "inner").drop("_card")
    else:
        t = (
            t.withColumn("r_seq", F.lit(None).cast("long"))
            .withColumn("r_type", F.lit(None).cast("string"))
            .withColumn("r_amount", F.lit(None).cast("double"))
            .withColumn("r_duration", F.lit(None).cast("long"))
        )
    parts = [t.select(*STEP_INPUT_COLUMNS)]
    if history is not None:
        h = history.select(
            F.lit(HISTORY_KIND).alias("kind"),
            "seq",
            "card_type",
            shard.alias("shard"),
            F.col("user_id").cast("string").alias("user_id"),
            F.lit(None).cast("string").alias("id"),
            "created_at",
            "amount",
            F.lit(None).cast("long").alias("r_seq"),
            F.lit(None).cast("string").alias("r_type"),
            F.lit(None).cast("double").alias("r_amount"),
            F.col("waiting_duration").alias("r_duration"),
            F.lit(-1).alias("topic_partition"),
            F.col("seq").alias("topic_offset"),
        )
        parts.append(h.select(*STEP_INPUT_COLUMNS))
    if rules is not None:
        r = rules.select(
            F.lit(RULE_KIND).alias("kind"),
            "seq",
            "card_type",
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
            F.lit(None).cast("string").alias("user_id"),
            F.lit(None).cast("string").alias("id"),
            F.lit(None).cast("long").alias("created_at"),
            F.lit(None).cast("double").alias("amount"),
            F.col("seq").alias("r_seq"),
            F.col("type").alias("r_type"),
            F.col("amount").cast("double").alias("r_amount"),
            F.col("duration").cast("long").alias("r_duration"),
            "topic_partition",
            "topic_offset",
        )
        parts.append(r.select(*STEP_INPUT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_stream(step: DataFrame, fixed: bool = False) -> DataFrame:
    """Every scored transaction of the stream, with its rule and whether it alerts.

    A transaction comes again if a late delivery changes its result; the last one counts.
    ``fixed`` says that rules are attached to the transactions.
    """
    for name, value in STATE_STORE_CONF.items():
        step.sparkSession.conf.set(name, value)
    scored = step.groupBy("card_type", "shard").transformWithStateInPandas(CardScorer(fixed), SCORED_SCHEMA, "Append", "None")
    return scored.withColumn("id", F.col("id").cast("long"))
