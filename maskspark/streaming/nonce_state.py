"""Replay decisions over a message stream with keyed state.

The rule is the batch one (:func:`maskspark.operators.verify.nonce_decisions`):
uses of a pair of client and nonce are taken in order of (received_at,
delivery_id, pos) and a use is accepted when the last accepted use lies 300 s
or more before it (whole seconds); rejected uses do not extend the window.

The stream may deliver uses out of order, so a later micro-batch can hold a
use that sorts before uses already decided and change their decisions.  For
each pair the state therefore keeps the uses that can still be affected:

* ``carry``: the last accepted second among uses already folded away;
* the uses at or after the watermark (second, delivery id, position) with
  their current decisions.

Each batch merges the new uses, refolds the kept ones from ``carry`` and
emits every use whose decision is new or changed; a consumer keeps the last
emitted decision per unit.  Uses older than the watermark are folded into
``carry``.  Once the watermark passes the last accepted second plus 300 s no
later use can be rejected by the pair's history, and a timer drops the pair:
it is kept for 300 s of event time after its last accept.

Most nonces are used once, and starting a group costs far more than deciding
one.  Pairs are therefore dealt by hash to a fixed number of groups, each with
one state row for all its pairs.

A use may also arrive after the watermark has passed its time.  The engine
does not hand it to the state, so it gets no decision; :func:`latest_decisions`
finds such uses in the table of all uses and decides their pairs anew by the
batch rule.  The watermark delay only
decides how often that happens: the decisions equal the batch ones for any
arrival order and batch split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from maskspark.functions.timecols import epoch_seconds
from maskspark.operators.verify import NONCE_TTL_SECONDS, nonce_decisions
from maskspark.session import stage

DECISION_SCHEMA = "delivery_id long, pos int, client_id string, nonce string, accepted boolean, received_us long"
# One item per pair, then one per kept use in the order of the pairs.
STATE_SCHEMA = ("clients array<string>, nonces array<string>, carries array<long>, n_uses array<int>, "
                "us array<long>, secs array<long>, dids array<long>, poss array<int>, acc array<boolean>")
# Groups that the pairs are dealt to. A stream's checkpoint is tied to this number.
STATE_GROUPS = 1024


class _Pair(NamedTuple):
    """What is kept of one pair: the last second folded away, and later uses with their decisions."""

    carry: int | None = None
    uses: list[tuple] = []
    accepted: list[bool] = []


def fold(carry: int | None, uses: list[tuple], ttl: int = NONCE_TTL_SECONDS) -> tuple[list[bool], int | None]:
    """Decisions of ``uses`` (sorted (us, sec, delivery_id, pos)) after a last accept at ``carry``."""
    last = carry
    out = []
    for _, sec, _, _ in uses:
        ok = last is None or sec - last >= ttl
        if ok:
            last = sec
        out.append(ok)
    return out, last


def _pairs_of(value: tuple) -> dict[tuple, _Pair]:
    """Pairs by (client, nonce) from a state row."""
    clients, nonces, carries, n_uses, us, secs, dids, poss, acc = value
    uses, pairs, at = list(zip(us, secs, dids, poss)), {}, 0
    for client_id, nonce, carry, n in zip(clients, nonces, carries, n_uses):
        pairs[client_id, nonce] = _Pair(carry, uses[at:at + n], list(acc[at:at + n]))
        at += n
    return pairs


def _state_row(pairs: dict[tuple, _Pair]) -> tuple:
    uses = [use for pair in pairs.values() for use in pair.uses]
    return ([client_id for client_id, _ in pairs], [nonce for _, nonce in pairs], [pair.carry for pair in pairs.values()],
            [len(pair.uses) for pair in pairs.values()], *[[use[i] for use in uses] for i in range(4)],
            [ok for pair in pairs.values() for ok in pair.accepted])


def _step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pairs = _pairs_of(state.get) if state.exists else {}
    new = defaultdict(set)
    if not state.hasTimedOut:
        for pdf in batches:
            for client_id, nonce, *use in zip(*[pdf[c].tolist() for c in ("client_id", "nonce", "us", "sec", "delivery_id", "pos")]):
                new[client_id, nonce].add(tuple(use))
    changed = []
    for (client_id, nonce), added in new.items():
        pair = pairs.get((client_id, nonce), _Pair())
        before = dict(zip(pair.uses, pair.accepted))
        uses = sorted(added.union(pair.uses))
        decisions, _ = fold(pair.carry, uses)
        changed += [(use[2], use[3], client_id, nonce, ok, use[0]) for use, ok in zip(uses, decisions) if before.get(use) != ok]
        pairs[client_id, nonce] = _Pair(pair.carry, uses, decisions)

    # Fold away the uses the watermark has passed; keep the rest with their decisions.
    watermark_ms = state.getCurrentWatermarkMs()
    kept, expiries = {}, []
    for name, (carry, uses, decisions) in pairs.items():
        cut = 0
        while cut < len(uses) and uses[cut][1] < watermark_ms // 1000:
            cut += 1
        _, carry = fold(carry, uses[:cut])
        accepts = [use[1] for use, ok in zip(uses[cut:], decisions[cut:]) if ok] + ([carry] if carry is not None else [])
        expiry_ms = (max(accepts) + NONCE_TTL_SECONDS) * 1000
        if cut < len(uses) or expiry_ms > watermark_ms:
            kept[name] = _Pair(carry, uses[cut:], decisions[cut:])
            expiries.append(expiry_ms)
    if kept:
        state.update(_state_row(kept))
        state.setTimeoutTimestamp(max(min(expiries), watermark_ms + 1))
    elif state.exists:
        state.remove()
    if changed:
        yield pd.DataFrame(changed, columns=["delivery_id", "pos", "client_id", "nonce", "accepted", "received_us"])


def stateful_nonce_decisions(uses: DataFrame, max_delay: str = "1 day") -> DataFrame:
    """Decision changes of a streaming frame of uses (delivery_id, pos, client_id, nonce, received_at).

    ``max_delay`` is the watermark delay: uses that arrive later than that after the
    newest one get no decision here.
    """
    prepared = (uses.select("delivery_id", "pos", "client_id", "nonce", "received_at",
                            F.unix_micros("received_at").alias("us"), epoch_seconds("received_at").alias("sec"),
                            F.pmod(F.xxhash64("client_id", "nonce"), F.lit(STATE_GROUPS)).alias("_group"))
                .withWatermark("received_at", max_delay))
    return (prepared.groupBy("_group")
            .applyInPandasWithState(_step, DECISION_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def late_pairs(changes: DataFrame, uses: DataFrame) -> DataFrame:
    """Pairs of client and nonce with a use that came too late for the keyed state."""
    return uses.join(changes, ["delivery_id", "pos"], "left_anti").select("client_id", "nonce").distinct()


def latest_decisions(changes: DataFrame, uses: DataFrame, version: str = "_batch") -> DataFrame:
    """The decision in force per unit.

    It is the last one emitted, or for pairs with late uses the batch rule's over ``uses``,
    the table of all uses so far.
    """
    late = stage(late_pairs(changes, uses), "late")
    columns = ["delivery_id", "pos", "client_id", "nonce", "accepted"]
    if late.isEmpty():
        return _last_emitted(changes, version)
    again = (nonce_decisions(uses.join(late, ["client_id", "nonce"], "left_semi"))
             .withColumnRenamed("nonce_accepted", "accepted").select(*columns))
    return _last_emitted(changes.join(late, ["client_id", "nonce"], "left_anti"), version).unionByName(again)


def _last_emitted(changes: DataFrame, version: str) -> DataFrame:
    return (changes.groupBy("delivery_id", "pos")
            .agg(F.max_by(F.struct("client_id", "nonce", "accepted"), F.col(version)).alias("_d"))
            .select("delivery_id", "pos", F.col("_d.client_id").alias("client_id"),
                    F.col("_d.nonce").alias("nonce"), F.col("_d.accepted").alias("accepted")))
