"""Guards on risky deletes and secret changes.

* ``issue_grants``: time-boxed delete privileges for writers.
* ``authorize_deletes``: a delete needs the session's latest grant to be a live
  ``DELETE_PARCEL`` grant (an as-of lookup per session).
* ``limit_deletes``: at most ``limit`` accepted deletes per user in a trailing window;
  a statement crossing the limit fails whole and uses none of the allowance.
* ``delete_bursts``: the monitoring form, counting every attempt.
* ``guard_password_changes``: password hashes change only when explicitly allowed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.functions.images import image_text
from parcelgrid.functions.timeline import MICROS_PER_SECOND, carry_last, micros, trailing_count
from parcelgrid.session import materialize

# The grouped functions below run in Python workers; pickling this module by
# value lets workers run them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The only operation a delete grant may be issued for.
DELETE_OPERATION = "DELETE_PARCEL"
#: Role allowed to request delete grants.
GRANTEE_ROLE = "writer"

DAY_SECONDS = 86_400


def grant_terms() -> tuple[Column, Column]:
    """Why a grant request is refused (null if it isn't), and when an accepted grant expires.

    Minutes are not bounded: zero or negative minutes give an already expired grant.
    """
    reason = (
        F.when(F.col("role_name") != GRANTEE_ROLE, F.lit("not_writer"))
        .when(~F.coalesce(F.col("operation") == DELETE_OPERATION, F.lit(False)), "bad_operation")
        .when(F.col("minutes").isNull(), F.lit("invalid_minutes"))
    )
    expires = F.timestamp_micros(
        micros("ts") + F.col("minutes").cast("long") * F.lit(60 * MICROS_PER_SECOND)
    )
    return reason, expires


def issue_grants(requests: DataFrame) -> DataFrame:
    """Judge grant requests; accepted grants expire ``minutes`` after the request."""
    reason, expires = grant_terms()
    return requests.select(
        "event_id",
        "session_id",
        "user_name",
        "ts",
        F.when(reason.isNull(), expires).alias("expires_at"),
        reason.alias("reason"),
        "operation",
    )


def authorize_deletes(
    deletes: DataFrame, grants: DataFrame, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Judge each delete against the latest accepted grant of its session.

    The latest grant is the one with the greatest (ts, event_id) not after the delete.
    Reasons in order: ``no_grant``, ``other_operation``, ``expired`` (still valid at the
    exact expiry instant).
    """
    accepted = grants.filter(F.col("reason").isNull())
    d = deletes.select(
        "session_id",
        "ts",
        "event_id",
        "user_name",
        "statement_id",
        "parcel_id",
        F.lit(None).cast("struct<operation:string,expires_at:timestamp>").alias("grant"),
        F.lit(True).alias("_is_delete"),
    )
    g = accepted.select(
        "session_id",
        "ts",
        "event_id",
        F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("long").alias("statement_id"),
        F.lit(None).cast("long").alias("parcel_id"),
        F.struct("operation", "expires_at").alias("grant"),
        F.lit(False).alias("_is_delete"),
    )
    bucket = F.floor(micros("ts") / F.lit(bucket_seconds * MICROS_PER_SECOND))
    carried = carry_last(
        d.unionByName(g), ["session_id"], ["ts", "event_id"], "grant", bucket, "latest"
    )
    reason = (
        F.when(F.col("latest").isNull(), F.lit("no_grant"))
        .when(
            ~F.coalesce(F.col("latest.operation") == DELETE_OPERATION, F.lit(False)),
            F.lit("other_operation"),
        )
        .when(F.col("latest.expires_at") < F.col("ts"), F.lit("expired"))
    )
    return carried.filter(F.col("_is_delete")).select(
        "event_id", "session_id", "user_name", "statement_id", "parcel_id", "ts",
        reason.alias("reason"),
    )


def fold_statements(
    statements: Iterable[tuple[int, int]], recent: list[tuple[int, int]], limit: int, span_us: int
) -> tuple[list[bool], list[tuple[int, int]]]:
    """Apply the rate limit to one user's statements, given as (time, rows) in order.

    ``recent`` holds the accepted statements of the last span before them. Returns whether each
    statement is accepted, and the accepted ones of the last span up to the last statement.
    """
    accepted = []
    for t, k in statements:
        recent = [(s, n) for s, n in recent if s > t - span_us]
        accepted.append(k + sum(n for _, n in recent) <= limit)
        if accepted[-1]:
            recent.append((t, k))
    return accepted, recent


#: Accepted statements that can still count, as (time, rows).
RECENT = "array<struct<t:long,k:long>>"
#: States from which a stretch is folded before its true one is known.
GUESSES = 64


def _rows(table: pa.Table, *columns: str) -> list[tuple]:
    """Rows of a group in the order in which the limit takes statements."""
    order = [("t", "ascending"), ("statement_id", "ascending"), ("solo", "ascending")]
    at = pc.sort_indices(table, order, null_placement="at_start")
    return list(zip(*[table[c].take(at).to_pylist() for c in columns], strict=True))


def _state(recent: Iterable) -> tuple[tuple[int, int], ...]:
    return tuple((r["t"], r["k"]) if isinstance(r, dict) else r for r in recent or ())


def _stretch_starts(stretches: DataFrame, limit: int, span_us: int, stretch_us: int) -> DataFrame:
    """The accepted statements that count at the start of each later stretch of a long burst.

    A stretch depends on the one before it, but rarely on how that one began. So every stretch is
    folded at once from guessed states: those that arise when the limit starts anew somewhere in the
    two spans before it. The stretches of a burst are then chained, one row for each guess. Where no
    guess is the true state, the stretch is folded again from that, until all chains are complete.
    """
    key = ["user_name", "burst", "stretch"]
    begin = F.col("burst.t") + (F.col("stretch") + 1) * F.lit(stretch_us)
    ahead = stretches.filter(F.col("t") >= begin - 2 * span_us).withColumn("stretch", F.col("stretch") + 1)
    both = stretches.withColumn("own", F.lit(True)).unionByName(ahead.withColumn("own", F.lit(False)))
    moves = f"user_name string, burst struct<t:long,statement_id:long,solo:long>, stretch long, start {RECENT}, end {RECENT}"

    def counting(recent: Iterable[tuple[int, int]], at: int) -> tuple:
        return tuple(r for r in recent if r[0] > at - span_us)

    def fold_all(table: pa.Table, starts: Iterable[tuple], rows: list[tuple]) -> pa.Table:
        last = table["burst"][0].as_py()["t"] + (table["stretch"][0].as_py() + 1) * stretch_us
        found = [(s, counting(fold_statements(rows, list(s), limit, span_us)[1], last)) for s in starts]
        kind = pa.list_(pa.struct([("t", pa.int64()), ("k", pa.int64())]))
        columns = {c: pa.repeat(table[c][0], len(found)) for c in key}
        for name, states in zip(("start", "end"), zip(*found, strict=True), strict=True):
            columns[name] = pa.array([[{"t": t, "k": k} for t, k in s] for s in states], kind)
        return pa.table(columns)

    def guess(table: pa.Table) -> pa.Table:
        rows = _rows(table, "t", "k", "own")
        own = [r[:2] for r in rows if r[2]]
        begin = table["burst"][0].as_py()["t"] + table["stretch"][0].as_py() * stretch_us
        before = [r[:2] for r in rows if not r[2]]
        anew = [i for i, r in enumerate(before) if r[0] < begin - span_us]
        starts = {()}
        for i in anew[:: len(anew) // GUESSES + 1]:
            starts.add(counting(fold_statements(before[i:], [], limit, span_us)[1], begin))
        # The last stretch of a burst has nothing after it.
        found = fold_all(table, starts, own)
        return found if own else found[:0]

    def again(table: pa.Table) -> pa.Table:
        return fold_all(table, [_state(table["start"][0].as_py())], _rows(table, "t", "k"))

    def chain(table: pa.Table) -> pa.Table:
        ends = {
            (stretch, _state(start)): end
            for stretch, start, end in zip(*[table[c].to_pylist() for c in ("stretch", "start", "end")], strict=True)
        }
        starts, end, stretch, last = [], [], 0, max(s for s, _ in ends)
        while end is not None and stretch <= last:
            state, end = end, ends.get((stretch, _state(end)))
            starts.append((stretch, state, end is not None))
            stretch += 1
        kind = pa.list_(pa.struct([("t", pa.int64()), ("k", pa.int64())]))
        columns = {c: pa.repeat(table[c][0], len(starts)) for c in key[:2]}
        stretch_of, state_of, known = zip(*starts, strict=True)
        return pa.table({**columns, "stretch": stretch_of, "start": pa.array(state_of, kind), "known": known})

    folded = materialize(both.groupBy(*key).applyInArrow(guess, moves))
    chained = moves.removesuffix(f", end {RECENT}") + ", known boolean"
    while True:
        starts = materialize(folded.groupBy(*key[:2]).applyInArrow(chain, chained))
        unknown = starts.filter(~F.col("known")).drop("known")
        if unknown.isEmpty():
            return starts.drop("known")
        right = stretches.join(unknown, key).groupBy(*key).applyInArrow(again, moves)
        folded = materialize(folded.unionByName(right))


def limit_deletes(
    deletes: DataFrame,
    limit: int = 5,
    span_seconds: int = 60,
    bucket_seconds: int = 3600,
    stretch_seconds: int = 3600,
) -> DataFrame:
    """Rate-limit accepted deletes per user: a statement of k rows at time t fails whole
    when k plus the user's accepted rows in ``(t - span, t]`` exceeds ``limit``.

    A statement is the rows of one user sharing ``statement_id``; a delete without a
    statement id is a statement of its own. Statements are decided in (ts,
    statement_id) order. Decisions depend on earlier decisions, so they are a fold over one
    row per statement. It is split at every gap of at least ``span`` between a user's
    statements, since nothing before such a gap can count after it. Bursts without such a gap
    are cut into stretches of ``stretch_seconds`` (at least twice the span), which are folded
    apart; see ``_stretch_starts``. So a user who never pauses is spread over many tasks.
    """
    if stretch_seconds < 2 * span_seconds:
        raise ValueError("stretch_seconds must be at least twice span_seconds")
    span_us, stretch_us = span_seconds * MICROS_PER_SECOND, stretch_seconds * MICROS_PER_SECOND
    key = ["user_name", "statement_id", "solo"]

    def with_solo(df: DataFrame) -> DataFrame:
        return df.withColumn("solo", F.when(F.col("statement_id").isNull(), F.col("event_id")))

    # One row per statement, read several times below: computed once.
    stmts = materialize(
        with_solo(deletes).groupBy(*key).agg(micros(F.min("ts")).alias("t"), F.count(F.lit(1)).alias("k"))
    )
    # A statement larger than the limit fails whatever came before and uses no
    # allowance, so it is decided here and kept out of the bursts.
    oversized = stmts.filter(F.col("k") > limit).select(*key, F.lit(False).alias("accepted"))
    stmts = stmts.filter(F.col("k") <= limit)
    order = ["t", "statement_id", "solo"]
    bucket = F.floor(F.col("t") / F.lit(bucket_seconds * MICROS_PER_SECOND))
    with_prev = carry_last(
        stmts.withColumn("_tv", F.col("t")),
        ["user_name"], order, "_tv", bucket, "_prev", include_current=False,
    )
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | (F.col("t") - F.col("_prev") >= F.lit(span_us)),
            F.struct(*order),
        ),
    )
    bursts = carry_last(starts, ["user_name"], order, "_start", bucket, "burst")
    stretch = F.floor((F.col("t") - F.col("burst.t")) / F.lit(stretch_us)).alias("stretch")
    stretches = materialize(bursts.select(*key, "t", "k", "burst", stretch))
    place = ["user_name", "burst", "stretch"]
    later = stretches.filter(F.col("stretch") > 0)
    if later.isEmpty():
        started = stretches.withColumn("start", F.lit(None).cast(RECENT))
    else:
        long = stretches.join(later.select("user_name", "burst").distinct(), ["user_name", "burst"], "left_semi")
        started = stretches.join(_stretch_starts(long, limit, span_us, stretch_us), place, "left")

    def decide(table: pa.Table) -> pa.Table:
        rows = _rows(table, "t", "k", *key)
        recent = list(_state(table["start"][0].as_py()))
        accepted, _ = fold_statements([r[:2] for r in rows], recent, limit, span_us)
        columns = dict(zip(key, zip(*[r[2:] for r in rows], strict=True), strict=True))
        kinds = (pa.string(), pa.int64(), pa.int64())
        columns = {c: pa.array(v, kind) for (c, v), kind in zip(columns.items(), kinds, strict=True)}
        return pa.table({**columns, "accepted": accepted})

    decided = (
        started.groupBy(*place)
        .applyInArrow(decide, "user_name string, statement_id long, solo long, accepted boolean")
        .unionByName(oversized)
    )
    d = with_solo(deletes)
    cond = [d[c].eqNullSafe(decided[c]) for c in key]
    return d.join(decided, cond, "left").select(
        d["event_id"],
        d["user_name"],
        d["statement_id"],
        d["ts"],
        F.when(~F.coalesce(decided["accepted"], F.lit(False)), F.lit("rate_limited")).alias("reason"),
    )


def delete_bursts(deletes: DataFrame, limit: int = 5, span_seconds: int = 60) -> DataFrame:
    """Count every delete attempt of the same user in ``(ts - span, ts]``; flag > limit."""
    counted = trailing_count(
        deletes.select("event_id", "user_name", "ts"), ["user_name"], "ts", span_seconds, "window_count"
    )
    return counted.select(
        "event_id",
        "user_name",
        "ts",
        F.col("window_count").cast("long"),
        (F.col("window_count") > limit).alias("flagged"),
    )


def prune_tracking(tracking: DataFrame, as_of: F.Column, keep_seconds: int = 3600) -> DataFrame:
    """Keep tracking rows at or after ``as_of - keep``; strictly older rows are dropped."""
    cutoff = F.timestamp_micros(micros(as_of) - F.lit(keep_seconds * MICROS_PER_SECOND))
    return tracking.filter(F.col("ts") >= cutoff)


def guard_password_changes(
    updates: DataFrame, allow: str | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Reject employee updates that change the password hash unless ``allow == 'true'``.

    Missing and null hashes are equal to each other. ``keep`` names further columns of the
    updates to return.
    """
    old_h = image_text(F.col("old_data"), "password_hash")
    new_h = image_text(F.col("new_data"), "password_hash")
    allowed = F.lit(allow).cast("string").eqNullSafe(F.lit("true"))
    return updates.select(
        "change_id",
        "record_id",
        F.when(~old_h.eqNullSafe(new_h) & ~allowed, F.lit("password_locked")).alias("reason"),
        *keep,
    )


def guarded_parcel_delete(
    deletes: DataFrame,
    grants: DataFrame,
    parcels: DataFrame,
    movements: DataFrame,
    limit: int = 5,
    span_seconds: int = 60,
) -> DataFrame:
    """Judge parcel deletes end to end: grant check, then rate limit, then existence.

    A parcel already removed by an earlier accepted delete (by ts, event_id) counts as
    unknown. ``removed_movements`` is the number of distinct movements an accepted
    delete removes with its parcel (0 when rejected).
    """
    authorized = materialize(authorize_deletes(deletes, grants))
    limited = limit_deletes(authorized.filter(F.col("reason").isNull()), limit, span_seconds)
    judged = materialize(
        authorized.join(
            limited.select("event_id", F.col("reason").alias("_limit")), "event_id", "left"
        ).withColumn("reason", F.coalesce(F.col("reason"), F.col("_limit")))
    )
    existing = judged.filter(F.col("reason").isNull()).join(
        parcels.select(F.col("id").alias("parcel_id")), "parcel_id", "left_semi"
    )
    first = existing.groupBy("parcel_id").agg(
        F.min_by("event_id", F.struct("ts", "event_id")).alias("event_id")
    )
    removed = (
        movements.select("id", "parcel_id")
        .join(first.select("parcel_id"), "parcel_id", "left_semi")
        .groupBy("parcel_id")
        .agg(F.count_distinct("id").alias("_moves"))
    )
    accepted = first.join(removed, "parcel_id", "left").select(
        "event_id", F.coalesce(F.col("_moves"), F.lit(0)).alias("_moves"), F.lit(True).alias("_ok")
    )
    out = judged.join(accepted, "event_id", "left")
    return out.select(
        "event_id",
        "parcel_id",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_ok").isNull(), F.lit("unknown_parcel"))
        .alias("reason"),
        F.when(F.col("_ok"), F.col("_moves")).otherwise(F.lit(0)).cast("long").alias("removed_movements"),
        "user_name",
        "ts",
    )


def security_incidents(refusals: Mapping[str, DataFrame]) -> DataFrame:
    """How often each user was refused something, per day and kind of refusal.

    ``refusals`` maps the name of each kind, which becomes a column, to its refusals with
    ``user_name`` and the UTC ``day``.
    """
    rows = [
        df.select("day", "user_name", F.lit(kind).alias("kind")) for kind, df in refusals.items()
    ]
    return (
        reduce(DataFrame.unionAll, rows)
        .groupBy("day", "user_name")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in refusals])
    )
