"""Parcel deletes judged continuously: grant check, then the rate limit of each user.

Two stateful processors follow each other. The first keeps, for each session, its latest accepted
grant and the events that still wait. Once the watermark has passed an event's time, nothing from
before it can arrive, and a timer judges the waiting deletes in event-time order. The second keeps
the accepted deletes of the last limit span of each user; all deletes that the watermark has passed
reach it together. A micro-batch reads and writes only the sessions and users that it touches.

An event is late when an earlier micro-batch held a time more than the allowed lateness after its
own: late deletes are reported as ``late`` and use no allowance, late grants are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from parcelgrid.functions.timeline import MICROS_PER_SECOND
from parcelgrid.operators.guards import DELETE_OPERATION, fold_statements, grant_terms
from parcelgrid.streaming.common import judged_times, stateful, write_batch

# The processors run in Python workers; pickling this module by value lets workers run them even
# where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("statement_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
JUDGED = "event_id long, user_name string, statement_id long, ts_us long, reason string"


def _judged(event_id: int, user_name: str, statement_id: int | None, ts_us: int, reason: str | None) -> Row:
    return Row(event_id=event_id, user_name=user_name, statement_id=statement_id, ts_us=ts_us, reason=reason)


class GrantJudge(StatefulProcessor):
    """Judges the deletes of one session by its latest accepted grant."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.grant = handle.getValueState("grant", "operation string, expires_us long")
        event = "ts_us long, event_id long, operation string, expires_us long, user_name string, statement_id long"
        self.waiting = handle.getListState("waiting", event)

    def _wake(self, events: list[tuple]) -> None:
        self.handle.registerTimer(min(e[0] for e in events) // 1000 + 1)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        passed, new = timerValues.getCurrentWatermarkInMs() * 1000, []
        for r in rows:
            if r.ts_us >= passed:
                # Deletes have no operation; all accepted grants have one.
                new.append((r.ts_us, r.event_id, r.operation, r.expires_us, r.user_name, r.statement_id))
            elif r.operation is None:
                yield _judged(r.event_id, r.user_name, r.statement_id, r.ts_us, "late")
        if new:
            self.waiting.appendList(new)
            self._wake(new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = sorted((tuple(r) for r in self.waiting.get()), key=lambda e: e[:2])
        due = [e for e in waiting if e[0] < passed]
        if not due:
            return
        before = grant = self.grant.get()
        for ts_us, event_id, operation, expires_us, user_name, statement_id in due:
            if operation is not None:
                grant = (operation, expires_us)
                continue
            if grant is None:
                reason = "no_grant"
            elif grant[0] != DELETE_OPERATION:
                reason = "other_operation"
            else:
                reason = "expired" if grant[1] < ts_us else None
            yield _judged(event_id, user_name, statement_id, ts_us, reason)
        if grant is not before:
            self.grant.update(tuple(grant))
        if len(due) < len(waiting):
            self.waiting.put(waiting[len(due) :])
            self._wake(waiting[len(due) :])
        else:
            self.waiting.clear()


class LimitJudge(StatefulProcessor):
    """Applies the rate limit of one user to deletes that hold a grant."""

    def __init__(self, limit: int, span_us: int):
        self.limit, self.span_us = limit, span_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "t long, k int")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        statements: dict[tuple, list[Row]] = {}
        for r in rows:
            if r.reason is not None:
                yield r
                continue
            alone = r.statement_id is None
            order = (r.ts_us, 0 if alone else 1, r.event_id if alone else r.statement_id)
            statements.setdefault(order, []).append(r)
        if not statements:
            return
        ordered = sorted(statements)
        recent = [tuple(r) for r in self.recent.get()]
        accepted, recent = fold_statements([(o[0], len(statements[o])) for o in ordered], recent, self.limit, self.span_us)
        self.recent.put(recent) if recent else self.recent.clear()
        for order, fine in zip(ordered, accepted, strict=True):
            for r in statements[order]:
                yield _judged(r.event_id, r.user_name, r.statement_id, r.ts_us, None if fine else "rate_limited")


def start_delete_limit(
    events: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = "72 hours",
    limit: int = 5,
    span_seconds: int = 60,
) -> StreamingQuery:
    """Start the stream of session ``events``; decisions are written per micro-batch under ``sink``."""
    refused, expires = grant_terms()
    is_grant = F.col("kind") == "grant"
    used = events.filter((F.col("kind") == "delete") | (is_grant & refused.isNull()))
    # Without a watermark, late events pass the removal of repeats and are reported by the judge.
    rows = used.dropDuplicates(["event_id"]).select(
        "session_id",
        "ts",
        "event_id",
        "user_name",
        "statement_id",
        F.when(is_grant, F.col("operation")).alias("operation"),
        F.when(is_grant, F.unix_micros(expires)).alias("expires_us"),
    )
    granted = (
        judged_times(rows, checkpoint, lateness)
        .groupBy("session_id")
        .transformWithState(GrantJudge(), JUDGED, "append", "eventTime")
    )
    limiter = LimitJudge(limit, span_seconds * MICROS_PER_SECOND)
    judged = granted.groupBy("user_name").transformWithState(limiter, JUDGED, "append", "none")
    decided = judged.select(
        "event_id", "user_name", "statement_id", F.timestamp_micros("ts_us").alias("ts"), "reason"
    )
    with stateful(events.sparkSession):
        return (
            decided.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
