"""Milestone facts per claim as a state that batches of events are merged into.

One narrow row per claim holds what all its events so far amount to. Minima and maxima merge
with those of a new batch. Three facts depend on a threshold that a batch can move: the first
documents received after the first notice, the first fulfilment after the last request, and
the payments that no reopening follows. While the threshold stands, they merge too. Once it
moves, only events on the far side of it count, and stored events are read again, for those
claims alone for which the state shows that such events exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import day_of
from kestrel.operators.joins import join_spread
from kestrel.plans import milestones as ms
from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

KEY = "sinistro_id"
#: Columns that merge by themselves: the smallest, the greatest, and those that go with one of them.
LEAST = ["first_notice_id"]
GREATEST = ["last_notice_id", "last_notice_day", "last_reanalysis_id", "last_reopen_id", "last_reopen_day", "last_denial_id",
            "last_request_id", "last_block_id", "last_received_id", "last_fulfilment_id", "last_listed_id"]
WITH_LEAST = {"first_notice_ts": "first_notice_id"}
WITH_GREATEST = {"last_reanalysis_day": "last_reanalysis_id", "last_denial_ts": "last_denial_id"}
SUMMARY = LEAST + GREATEST + [*WITH_LEAST, *WITH_GREATEST]
TYPES = {"id": "long", "day": "date", "ts": "timestamp_ntz"}
STATE = ", ".join([f"{KEY} long", *[f"{c} {TYPES[c.rsplit('_', 1)[1]]}" for c in SUMMARY], "has_receipts boolean",
                   "received_day date", "fulfilled_day date", "first_paid date", "last_paid date", "payments long"])
THRESHOLD_FACTS = ["received_day", "fulfilled_day", "first_paid", "last_paid", "payments"]


def merge_summaries(fresh: DataFrame, state: DataFrame) -> DataFrame:
    """The claims of ``fresh``, each with its events so far as one summary. The claim's columns in
    ``state`` come along as ``old_`` columns, and ``new_receipts`` is ``has_receipts`` of ``fresh``."""
    old = state.select(KEY, *[F.col(c).alias(f"old_{c}") for c in state.columns if c != KEY])

    def picked(name: str, by: str, extreme: Callable[..., Column]) -> Column:
        return F.when(extreme(by, f"old_{by}") == F.col(by), F.col(name)).otherwise(F.col(f"old_{name}"))

    return fresh.join(old, KEY, "left").withColumns({
        "new_receipts": F.col("has_receipts"),
        **{c: F.least(c, f"old_{c}") for c in LEAST}, **{c: F.greatest(c, f"old_{c}") for c in [*GREATEST, "has_receipts"]},
        **{c: picked(c, by, F.least) for c, by in WITH_LEAST.items()},
        **{c: picked(c, by, F.greatest) for c, by in WITH_GREATEST.items()}})


def batch_summary(events: DataFrame, codes: ms.EventCodes = ms.CODES, lines: DataFrame | None = None) -> DataFrame:
    """The partial summary of a batch; ``has_receipts``: it holds payments or reversals;
    ``last_listed_id``: its last document request with text in ``lines`` (null without ``lines``)."""
    receipts = F.max(F.col("evento_bb_id").isin(*codes.payment, *codes.reversal)).alias("has_receipts")
    found = ms.event_summary(events.filter(F.col(KEY).isNotNull()), codes, receipts)
    if lines is None:
        found = found.withColumn("last_listed_id", F.lit(None).cast("long"))
    else:
        listed = (events.filter(F.col("evento_bb_id").isin(*codes.request))
                  .join(lines.filter("descricao is not null").select("evento_id"), "evento_id", "left_semi")
                  .groupBy(KEY).agg(F.max("evento_id").alias("last_listed_id")))
        found = found.join(listed, KEY, "left")
    return found.select(KEY, *SUMMARY, "has_receipts")


def stored_kinds(codes: ms.EventCodes = ms.CODES) -> Column:
    """The events that may have to be read again; all others are kept as part of the state only."""
    return F.col("evento_bb_id").isin(*codes.fulfilment, *codes.payment, *codes.reversal)


def days_after_thresholds(events: DataFrame, summary: DataFrame, codes: ms.EventCodes = ms.CODES) -> DataFrame:
    """First day on which documents came after the first notice, and first fulfilment after the last request."""
    fulfilments = events.filter(F.col("evento_bb_id").isin(*codes.fulfilment)).select(KEY, "evento_id", "evento_bb_id", day_of("dt_evento").alias("day"))
    later = summary.filter("last_received_id > first_notice_id or last_fulfilment_id > last_request_id")
    joined = join_spread(fulfilments, later.select(KEY, "first_notice_id", "last_request_id"), KEY, "evento_id")
    received = F.col("evento_bb_id").isin(*codes.received) & (F.col("evento_id") > F.col("first_notice_id"))
    return joined.groupBy(KEY).agg(F.min(F.when(received, F.col("day"))).alias("received_day"),
                                   F.min(F.when(F.col("evento_id") > F.col("last_request_id"), F.col("day"))).alias("fulfilled_day"))


def advance(state: DataFrame, batch: DataFrame, history: Callable[[DataFrame], DataFrame], payments: DataFrame,
            codes: ms.EventCodes = ms.CODES, lines: DataFrame | None = None) -> DataFrame:
    """The new state rows of the claims in ``batch``. ``state`` holds the rows so far;
    ``history(claims)`` returns the stored events of some claims and is asked only for those
    whose thresholds moved past events that are stored. Late and repeated events are welcome.
    ``lines`` holds the texts of document requests, which must be there when a request arrives."""
    def moved(threshold: str) -> Column:
        return ~F.col(threshold).eqNullSafe(F.col(f"old_{threshold}"))

    compared = merge_summaries(batch_summary(batch, codes, lines), state).withColumns({
        "notice_moved": moved("first_notice_id"), "request_moved": moved("last_request_id"),
        "payments_moved": F.col("new_receipts") | moved("last_reopen_id")})
    compared = compared.withColumn("read_again", F.coalesce(
        F.col("notice_moved") & (F.col("old_last_received_id") > F.col("first_notice_id")), F.lit(False)) | F.coalesce(
        F.col("request_moved") & (F.col("old_last_fulfilment_id") > F.col("last_request_id")), F.lit(False)) | F.coalesce(
        F.col("payments_moved") & F.col("old_has_receipts") & (F.col("new_receipts") | (F.col("old_payments") > 0)), F.lit(False)))
    compared = compared.select(KEY, *SUMMARY, "has_receipts", "notice_moved", "request_moved", "payments_moved", "read_again",
                               *[f"old_{c}" for c in THRESHOLD_FACTS])
    compared = stage_table(compared, scratch_path(batch.sparkSession, "milestone-state"))  # several uses follow

    # The batch and the stored events are read once for the days and for both sides of the payments.
    events = batch.unionByName(history(compared.filter("read_again").select(KEY))).filter(stored_kinds(codes))
    events = stage_table(events.select(KEY, "evento_id", "evento_bb_id", "dt_evento", "num_recibo"),
                         scratch_path(batch.sparkSession, "milestone-events"))
    days = days_after_thresholds(events, compared, codes)
    paid = ms.payment_summary(ms.effective_payments(events, payments, compared.filter("has_receipts"), codes))

    def fact(name: str, is_moved: str) -> Column:
        return F.when(F.col(is_moved), F.col(name)).otherwise(F.least(name, f"old_{name}")).alias(name)

    def payment(name: str) -> Column:
        return F.when(F.col("payments_moved"), F.col(name)).otherwise(F.col(f"old_{name}")).alias(name)

    return (compared.join(days, KEY, "left").join(paid, KEY, "left")
            .select(KEY, *SUMMARY, "has_receipts", fact("received_day", "notice_moved"), fact("fulfilled_day", "request_moved"),
                    payment("first_paid"), payment("last_paid"), F.coalesce(payment("payments"), F.lit(0)).cast("long").alias("payments")))


def parts_from_state(state: DataFrame, claims: DataFrame, inspections: DataFrame) -> ms.MilestoneParts:
    """Every milestone table, with the facts of the claims' state rows."""
    notices = F.when(F.col("last_notice_id") > F.col("first_notice_id"), 2).when(F.col("first_notice_id").isNotNull(), 1).otherwise(0)
    summary = state.withColumn("notices", notices)
    # Documents count as received after the notice only if nothing was reopened or requested since.
    days = state.select(KEY, F.when(F.col("last_block_id") <= F.col("first_notice_id"), F.col("received_day")).alias("after_receipt"),
                        F.col("fulfilled_day").alias("after_requests"))
    paid = state.filter("payments > 0").select(KEY, "first_paid", "last_paid", "payments")
    return ms.parts_of_facts(summary, days, paid, claims, inspections)


def checklist_from_state(state: DataFrame) -> DataFrame:
    """For each claim with document requests, whether a fulfilment follows the last of them and so all."""
    return state.filter("last_listed_id is not null").select(
        KEY, F.coalesce(F.col("last_fulfilment_id") > F.col("last_listed_id"), F.lit(False)).alias("complete"))
