"""Claim lifecycle milestones derived from the claim event log.

The event log is ordered by ``evento_id`` (insertion order); late rows make that order
disagree with ``dt_evento``, and some rows are exported twice. Every milestone here is
built from

1. one aggregate per claim over the event log (:func:`event_summary`) whose values do
   not change when a row is repeated (min, max, min-by/max-by, count of distinct ids);
2. one pass joining the fulfilment events to per-claim thresholds ("first documents
   received after the first notice", "first fulfilment after the last request");
3. small per-claim joins between these summaries, inspections and payments.

Aggregates combine map-side, so the catastrophe claim that holds a large share of the
log is reduced to one partial row per task before any shuffle. Joins of
events to a per-claim table deal each claim's events over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import day_of
from kestrel.operators.joins import join_spread
from kestrel.plans.scope import RURAL


@dataclass(frozen=True)
class EventCodes:
    """Event codes of the claim log."""
    notice: tuple[int, ...] = (1100,)
    reanalysis: tuple[int, ...] = (1190,)
    request: tuple[int, ...] = (1130,)
    received: tuple[int, ...] = (1110,)
    fulfilment: tuple[int, ...] = (1110, 1201)
    denial: tuple[int, ...] = (1140,)
    payment: tuple[int, ...] = (1152,)
    reversal: tuple[int, ...] = (1154, 1156)

    @property
    def reopening(self) -> tuple[int, ...]:
        return self.notice + self.reanalysis


CODES = EventCodes()


def _when(codes: tuple[int, ...], value: Column) -> Column:
    return F.when(F.col("evento_bb_id").isin(*codes), value)


def distinct_events(events: DataFrame) -> DataFrame:
    """Drop exported copies: rows equal in ``evento_id`` are the same event."""
    return events.dropDuplicates(["evento_id"])


def event_summary(events: DataFrame, codes: EventCodes = CODES, *more: Column) -> DataFrame:
    """One row per claim with every per-claim fact the milestones need, and the aggregates in
    ``more``. Only min, max, min_by/max_by on fixed-width values and one distinct count are used,
    so the aggregate runs hash-based and combines map-side."""
    eid = F.col("evento_id")
    day = day_of("dt_evento")
    notice_id = _when(codes.notice, eid)
    reanalysis_id = _when(codes.reanalysis, eid)
    denial_id = _when(codes.denial, eid)
    return events.groupBy("sinistro_id").agg(
        F.min(notice_id).alias("first_notice_id"),
        F.min_by(F.col("dt_evento"), notice_id).alias("first_notice_ts"),
        F.count_distinct(notice_id).alias("notices"),
        F.max(notice_id).alias("last_notice_id"),
        F.max(_when(codes.notice, day)).alias("last_notice_day"),
        F.max(reanalysis_id).alias("last_reanalysis_id"),
        F.max_by(day, reanalysis_id).alias("last_reanalysis_day"),
        F.max(_when(codes.reopening, eid)).alias("last_reopen_id"),
        F.max(_when(codes.reopening, day)).alias("last_reopen_day"),
        F.max(denial_id).alias("last_denial_id"),
        F.max_by(F.col("dt_evento"), denial_id).alias("last_denial_ts"),
        F.max(_when(codes.request, eid)).alias("last_request_id"),
        F.max(_when(codes.reopening + codes.request, eid)).alias("last_block_id"),
        F.max(_when(codes.received, eid)).alias("last_received_id"),
        F.max(_when(codes.fulfilment, eid)).alias("last_fulfilment_id"),
        *more,
    )


def first_notice(summary: DataFrame) -> DataFrame:
    """The notice with the smallest evento_id of each claim."""
    return summary.filter(F.col("first_notice_id").isNotNull()).select(
        "sinistro_id", F.col("first_notice_id").alias("evento_id"), F.col("first_notice_ts").alias("dt_evento"))


def repeated_notices(summary: DataFrame) -> DataFrame:
    """Claims notified more than once, with their count of distinct notices."""
    return summary.filter(F.col("notices") > 1).select("sinistro_id", F.col("notices").cast("bigint"))


def claim_reopened(summary: DataFrame) -> DataFrame:
    """Latest reopening day: the last re-analysis (by sequence), or the latest notice day
    when the claim has two or more notices; the later of the two."""
    a = F.col("last_reanalysis_day")
    b = F.when(F.col("notices") >= 2, F.col("last_notice_day"))
    return summary.select("sinistro_id", F.greatest(a, b).alias("data_evento")).filter(
        F.col("data_evento").isNotNull())


def claim_denied(summary: DataFrame) -> DataFrame:
    """Last denial (by sequence) that still stands: no notice or re-analysis after it."""
    d = F.col("last_denial_id")
    stands = d.isNotNull() & (F.col("last_reopen_id").isNull() | (F.col("last_reopen_id") < d))
    return summary.filter(stands).select(
        "sinistro_id", d.alias("evento_id"), day_of("last_denial_ts").alias("data_evento"))


def fulfilment_days(events: DataFrame, summary: DataFrame, codes: EventCodes = CODES) -> DataFrame:
    """Per claim: the earliest documents-received day after the first notice (only for
    claims where nothing reopened or requested more after it), and the earliest
    fulfilment day after the last request (only when one exists).

    Because the fulfilments after a later request are a subset of those after an earlier
    one, "the latest of each request's first fulfilment" equals "the first fulfilment
    after the last request", so one threshold per claim suffices.
    """
    n = F.col("first_notice_id")
    thresholds = summary.select(
        "sinistro_id",
        F.when(n.isNotNull() & (F.col("last_block_id") <= n) & (F.col("last_received_id") > n), n).alias("t_receipt"),
        F.when(F.col("last_fulfilment_id") > F.col("last_request_id"), F.col("last_request_id")).alias("t_request"),
    ).filter(F.col("t_receipt").isNotNull() | F.col("t_request").isNotNull())
    fulfil = events.filter(F.col("evento_bb_id").isin(*codes.fulfilment)).select(
        "sinistro_id", "evento_id", "evento_bb_id", day_of("dt_evento").alias("day"))
    joined = join_spread(fulfil, thresholds, "sinistro_id", "evento_id")
    is_received = F.col("evento_bb_id").isin(*codes.received)
    return joined.groupBy("sinistro_id").agg(
        F.min(F.when(is_received & (F.col("evento_id") > F.col("t_receipt")), F.col("day"))).alias("after_receipt"),
        F.min(F.when(F.col("evento_id") > F.col("t_request"), F.col("day"))).alias("after_requests"),
    )


def analysis_after_receipt(fulfil: DataFrame) -> DataFrame:
    return fulfil.filter(F.col("after_receipt").isNotNull()).select(
        "sinistro_id", F.col("after_receipt").alias("data_evento"))


def inspection_summary(inspections: DataFrame) -> DataFrame:
    """Per claim: latest request time R, the latest report among rows at R (null when none
    has one) and whether a row at R is still without report."""
    req, rep = F.col("dt_pedido_vistoria"), F.col("dt_parecer_vistoria")
    return inspections.groupBy("sinistro_id").agg(
        F.max(F.struct(req.alias("r"), rep.alias("report"))).alias("_latest"),
        F.max(F.struct(req.alias("r"), rep.isNull().alias("pending"))).alias("_pending"),
    ).select("sinistro_id", F.col("_latest.r").alias("requested_at"),
             F.col("_latest.report").alias("report_at"), F.col("_pending.pending").alias("pending"))


def _not_superseded_by_day(requested_at: Column) -> Column:
    return F.col("last_reopen_day").isNull() | (F.col("last_reopen_day") <= day_of(requested_at))


def inspection_requested(insp: DataFrame, summary: DataFrame) -> DataFrame:
    """Day of the latest inspection request, unless a notice or re-analysis came on a
    strictly later day."""
    j = insp.join(summary.select("sinistro_id", "last_reopen_day"), on="sinistro_id", how="left")
    return j.filter(_not_superseded_by_day(F.col("requested_at"))).select(
        "sinistro_id", day_of("requested_at").alias("data_evento"))


def inspection_completed(insp: DataFrame, summary: DataFrame) -> DataFrame:
    """Report day of the latest request, judged for supersession by the request day."""
    j = insp.filter(F.col("report_at").isNotNull()).join(
        summary.select("sinistro_id", "last_reopen_day"), on="sinistro_id", how="left")
    return j.filter(_not_superseded_by_day(F.col("requested_at"))).select(
        "sinistro_id", day_of("report_at").alias("data_evento"))


def effective_payments(events: DataFrame, payments: DataFrame, summary: DataFrame,
                       codes: EventCodes = CODES, status: str = "a", item: int = 1) -> DataFrame:
    """Payment events backed by an effective (status exactly ``status``), received and
    vouchered indemnity payment with the same receipt; not reversed at any time, not
    followed by a notice or re-analysis. One row per (event, payment)."""
    pay_events = distinct_events(
        events.filter(F.col("evento_bb_id").isin(*codes.payment) & F.col("num_recibo").isNotNull())
              .select("evento_id", "sinistro_id", "num_recibo"))
    good = payments.filter(
        (F.col("situacao_op") == F.lit(status)) & (F.col("item_val_estimativa") == F.lit(item))
        & F.col("dt_recebimento_cliente").isNotNull() & F.col("voucher_id").isNotNull()
        & F.col("num_recibo").isNotNull()
    ).select("sinistro_id", "num_recibo", "acerto_id",
             (F.col("val_acerto") + F.coalesce(F.col("val_correcao"), F.lit(0))).cast("decimal(18,2)").alias("val_pago"),
             day_of("dt_recebimento_cliente").alias("data_efetivacao"))
    reversed_receipts = events.filter(
        F.col("evento_bb_id").isin(*codes.reversal) & F.col("num_recibo").isNotNull()
    ).select("sinistro_id", "num_recibo").distinct()
    matched = (pay_events.join(good, on=["sinistro_id", "num_recibo"], how="inner")
               .join(reversed_receipts, on=["sinistro_id", "num_recibo"], how="left_anti"))
    reopen = summary.select("sinistro_id", "last_reopen_id")
    kept = join_spread(matched, reopen, "sinistro_id", "evento_id", "left").filter(
        F.col("last_reopen_id").isNull() | (F.col("last_reopen_id") <= F.col("evento_id")))
    return kept.select("sinistro_id", "evento_id", "acerto_id", "num_recibo", "val_pago", "data_efetivacao")


def payment_summary(effective: DataFrame) -> DataFrame:
    """Per claim: first and last effective payment day and the number of rows."""
    return effective.groupBy("sinistro_id").agg(
        F.min("data_efetivacao").alias("first_paid"), F.max("data_efetivacao").alias("last_paid"),
        F.count(F.lit(1)).alias("payments"))


def inspection_waived(insp: DataFrame, pay_summary: DataFrame, denied: DataFrame,
                      summary: DataFrame) -> DataFrame:
    """Pending latest inspection overtaken by an effective payment (request at or before
    the payment day, midnight) or by a standing denial (request at or before the denial
    event's full time)."""
    d = summary.filter(F.col("last_denial_id").isNotNull()).select(
        "sinistro_id", F.col("last_denial_ts").alias("denial_ts"))
    stand = denied.select("sinistro_id", F.col("data_evento").alias("denial_day")).join(d, "sinistro_id")
    j = (insp.filter(F.col("pending"))
             .join(pay_summary.select("sinistro_id", "last_paid"), "sinistro_id", "left")
             .join(stand, "sinistro_id", "left"))
    r = F.col("requested_at")
    pay_side = F.when(F.col("last_paid").isNotNull() & (r <= F.col("last_paid").cast("timestamp_ntz")), F.col("last_paid"))
    den_side = F.when(F.col("denial_ts").isNotNull() & (r <= F.col("denial_ts")), F.col("denial_day"))
    return j.select("sinistro_id", F.greatest(pay_side, den_side).alias("data_evento")).filter(
        F.col("data_evento").isNotNull())


def analysis_after_fulfilment(fulfil: DataFrame, completed: DataFrame) -> DataFrame:
    """Origin ``D``: every document request fulfilled (day of the last first-fulfilment);
    origin ``V``: the inspection report arrived (inspection_completed)."""
    d = fulfil.filter(F.col("after_requests").isNotNull()).select(
        "sinistro_id", F.lit("D").alias("origem"), F.col("after_requests").alias("data_evento"))
    v = completed.select("sinistro_id", F.lit("V").alias("origem"), "data_evento")
    return d.unionByName(v)


def claim_closed(claims: DataFrame, pay_summary: DataFrame, denied: DataFrame,
                 closed_status: str = "2") -> DataFrame:
    """Closed claims (status exactly ``closed_status``) with a closing candidate: their
    effective payments (count, last day) or their standing denial (1, its day); the later
    candidate wins, then the larger count."""
    closed = claims.filter(F.col("situacao") == F.lit(closed_status)).select("sinistro_id")
    j = (closed.join(pay_summary.select("sinistro_id", "last_paid", "payments"), "sinistro_id", "left")
               .join(denied.select("sinistro_id", F.col("data_evento").alias("denial_day")), "sinistro_id", "left"))
    pay = F.when(F.col("last_paid").isNotNull(), F.struct(F.col("last_paid").alias("d"), F.col("payments").alias("q")))
    den = F.when(F.col("denial_day").isNotNull(), F.struct(F.col("denial_day").alias("d"), F.lit(1).cast("bigint").alias("q")))
    best = F.greatest(pay, den)
    return j.select("sinistro_id", best.alias("_b")).filter(F.col("_b").isNotNull()).select(
        "sinistro_id", F.col("_b.d").alias("data_evento"), F.col("_b.q").cast("bigint").alias("quantidade"))


def claim_paid_total(claims: DataFrame, payments: DataFrame, status: str = "a", item: int = 1) -> DataFrame:
    """Per claim: sum of val_acerto + val_correcao over effective indemnity payments; a
    payment with a null correction adds nothing; 0 when none counts."""
    counted = payments.filter((F.col("situacao_op") == F.lit(status)) & (F.col("item_val_estimativa") == F.lit(item)))
    totals = counted.groupBy("sinistro_id").agg(F.sum(F.col("val_acerto") + F.col("val_correcao")).alias("_t"))
    return claims.select("sinistro_id").join(totals, "sinistro_id", "left").select(
        "sinistro_id", F.coalesce(F.col("_t"), F.lit(0)).cast("decimal(18,2)").alias("valor_pago"))


MILESTONE_COLUMNS = ["sinistro_id", "categoria", "reopened", "requested", "completed", "waived",
                     "in_analysis", "denied", "first_paid", "last_paid", "payments", "closed"]


@dataclass
class MilestoneParts:
    """The per-claim milestone tables, built once and shared."""
    summary: DataFrame
    reopened: DataFrame
    requested: DataFrame
    completed: DataFrame
    waived: DataFrame
    after_receipt: DataFrame
    after_fulfilment: DataFrame
    denied: DataFrame
    pay_summary: DataFrame
    closed: DataFrame
    effective: DataFrame | None = None


def parts_of_facts(summary: DataFrame, fulfil: DataFrame, pays: DataFrame, claims: DataFrame, inspections: DataFrame) -> MilestoneParts:
    """Every milestone table from the facts known per claim: its event summary, its days of
    fulfilment and its payments."""
    insp = inspection_summary(inspections)
    denied = claim_denied(summary)
    completed = inspection_completed(insp, summary)
    return MilestoneParts(
        summary=summary, reopened=claim_reopened(summary),
        requested=inspection_requested(insp, summary), completed=completed,
        waived=inspection_waived(insp, pays, denied, summary),
        after_receipt=analysis_after_receipt(fulfil),
        after_fulfilment=analysis_after_fulfilment(fulfil, completed),
        denied=denied, pay_summary=pays, closed=claim_closed(claims, pays, denied))


def milestone_parts(claims: DataFrame, events: DataFrame, payments: DataFrame,
                    inspections: DataFrame, codes: EventCodes = CODES,
                    stage: Callable[[DataFrame], DataFrame] | None = None,
                    compared: DataFrame | None = None) -> MilestoneParts:
    """Build every milestone table from one per-claim event summary. ``stage``
    materialises the summary once (for example :func:`kestrel.sources.stage.stage_table`
    on shared storage); without it the summary is cached. ``compared``, if given, is read in place of
    ``events`` for what is compared with the summary. It needs fulfilments, payments and reversals only."""
    summary = event_summary(events, codes)
    summary = stage(summary) if stage is not None else summary.persist()
    compared = events if compared is None else compared
    effective = effective_payments(compared, payments, summary, codes)
    parts = parts_of_facts(summary, fulfilment_days(compared, summary, codes), payment_summary(effective), claims, inspections)
    return replace(parts, effective=effective)


def claim_milestones(scope: DataFrame, parts: MilestoneParts,
                     inspection_categories: tuple[str, ...] | None = (RURAL,)) -> DataFrame:
    """One row per in-scope claim with every milestone date; inspection milestones only
    for ``inspection_categories`` (rural claims by default; None: every claim). All
    joins are one row per claim on each side."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select("sinistro_id", F.col("data_evento").alias(name))

    rural = (F.col("categoria").isin(*inspection_categories) if inspection_categories is not None
             else F.lit(True))
    m = (scope.select("sinistro_id", "categoria")
         .join(one(parts.reopened, "reopened"), "sinistro_id", "left")
         .join(one(parts.requested, "requested"), "sinistro_id", "left")
         .join(one(parts.completed, "completed"), "sinistro_id", "left")
         .join(one(parts.waived, "waived"), "sinistro_id", "left")
         .join(one(parts.after_receipt, "in_analysis"), "sinistro_id", "left")
         .join(one(parts.denied, "denied"), "sinistro_id", "left")
         .join(parts.pay_summary, "sinistro_id", "left")
         .join(one(parts.closed, "closed"), "sinistro_id", "left"))
    return m.select(
        "sinistro_id", "categoria", "reopened",
        F.when(rural, F.col("requested")).alias("requested"),
        F.when(rural, F.col("completed")).alias("completed"),
        F.when(rural, F.col("waived")).alias("waived"),
        "in_analysis", "denied", "first_paid", "last_paid",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"), "closed")
