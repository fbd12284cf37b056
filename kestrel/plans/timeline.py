"""Claim timelines: stages with a status, details grouped by month, in display order.

The timeline is a fold of the milestones over fixed passes. Each claim is one row; each
pass is one projection that updates the stage statuses only when the pass's milestone
exists and its guard holds (guards read the statuses left by earlier passes). Details
are emitted as rows tagged with their pass; a pass that clears a stage records its
number, and details of that stage from earlier passes are dropped. A detail is
identified by (stage, month, name): a later pass replaces an earlier detail with the
same name in the same month, while the same name in another month is a new entry.
Stages without details show one placeholder. Everything stays per claim, so claims are
independent and the work spreads evenly.

Stage statuses: 0 not started, 1 waiting on the customer, 2 waiting on the insurer,
3 done, 4 closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import is_blank, month_label, month_sort_key
from kestrel.plans.scope import RURAL
from kestrel.plans.stored_state import payment_number
from kestrel.plans.timeline_texts import (ANALYSIS, DETAILS, DOCUMENTS, INSPECTION, NOTICE, PRE_ANALYSIS, RESULT,
                                          STAGE_DESCRIPTIONS)

# Stages of a timeline per category: (number, name).
TIMELINE_LAYOUTS = {
    RURAL: [(1, NOTICE), (2, DOCUMENTS), (3, INSPECTION), (4, ANALYSIS), (5, RESULT)],
    "VIDA": [(1, NOTICE), (2, DOCUMENTS), (3, ANALYSIS), (4, RESULT)],
}
# Profile B: one layout for every claim, with a pre-analysis stage.
LAYOUT_B = [(1, NOTICE), (2, PRE_ANALYSIS), (3, DOCUMENTS), (4, INSPECTION), (5, ANALYSIS), (6, RESULT)]
ANALYSIS_PLACEHOLDER = DETAILS["in_analysis"]


def _has(column: str) -> Column:
    return F.col(column).isNotNull()


def _set(cond: Column, value, current: str) -> Column:
    return F.when(cond, F.lit(value)).otherwise(F.col(current))


def fold_statuses(state: DataFrame, profile: str = "A") -> DataFrame:
    """Apply the passes in order. ``state`` has one row per claim with the milestone
    columns, ``checklist_complete`` (null without checklist), optionally
    ``extra_checklist_complete`` (requirement checklist outcome) and ``rural`` (the
    claim's layout has an inspection stage). Adds the status of each stage, the pass that last
    cleared analysis and result, and the guard outcome of the guarded passes.

    Profile ``A`` (life and rural layouts) and profile ``B`` (one six-stage layout with
    a pre-analysis stage) differ in passes 1, 2, 4, 7, 9 and 11; profile B reads the two
    analysis origins ``analysis_d`` (all requests fulfilled) and ``analysis_v``
    (inspection report) instead of ``in_analysis``."""
    b = profile == "B"
    s = state.withColumns({"st_docs": F.lit(0), "st_insp": F.lit(0), "st_ana": F.lit(0), "st_res": F.lit(0),
                           "st_pre": F.lit(2 if b else 0), "reset_ana": F.lit(0), "reset_res": F.lit(0)})
    # pass 1: reopened
    r = _has("reopened")
    s = s.withColumns({"st_docs": _set(r, 0, "st_docs"), "st_ana": _set(r, 2, "st_ana"),
                       "reset_ana": _set(r, 1, "reset_ana"), "st_res": _set(r, 0, "st_res"),
                       "reset_res": _set(r, 1, "reset_res")})
    if b:
        s = s.withColumns({"st_pre": _set(r, 3, "st_pre"), "st_insp": _set(r, 0, "st_insp")})
    # pass 2: document checklist
    c = _has("checklist_complete")
    if b:
        pending = c & ~F.col("checklist_complete")
        s = s.withColumns({
            "st_pre": _set(c, 3, "st_pre"), "st_docs": _set(pending, 1, "st_docs"),
            "reset_ana": _set(pending & (F.col("st_ana") != 0), 2, "reset_ana"),
            "st_ana": _set(pending, 0, "st_ana"),
            "reset_res": _set(pending & (F.col("st_res") != 0), 2, "reset_res"),
            "st_res": _set(pending, 0, "st_res")})
    else:
        s = s.withColumn("st_docs", F.when(c & F.col("checklist_complete"), F.lit(3))
                         .when(c & (F.col("st_docs") == 0), F.lit(1)).otherwise(F.col("st_docs")))
    # pass 3 (profile A): requirement checklist, when the state carries its outcome
    if not b and "extra_checklist_complete" in state.columns:
        e = _has("extra_checklist_complete")
        pending = e & ~F.col("extra_checklist_complete")
        s = s.withColumns({
            "st_docs": F.when(e & F.col("extra_checklist_complete"), F.lit(3))
                        .when(pending, F.lit(1)).otherwise(F.col("st_docs")),
            "reset_ana": _set(pending & (F.col("st_ana") != 0), 3, "reset_ana"),
            "st_ana": _set(pending, 0, "st_ana"),
            "reset_res": _set(pending & (F.col("st_res") != 0), 3, "reset_res"),
            "st_res": _set(pending, 0, "st_res")})
    # passes 4-6: inspection (layouts with an inspection stage)
    rural = F.col("rural")
    s = s.withColumn("st_insp", _set(rural & _has("requested"), 2, "st_insp"))
    if b:
        s = s.withColumn("st_pre", _set(rural & _has("requested"), 3, "st_pre"))
    s = s.withColumn("st_insp", _set(rural & _has("completed"), 3, "st_insp"))
    s = s.withColumn("st_insp", _set(rural & _has("waived"), 3, "st_insp"))
    # pass 7: in analysis
    if b:
        by_docs = _has("analysis_d") & (F.col("st_insp") != 2)
        by_report = _has("analysis_v") & (F.col("st_docs") != 1)
        s = s.withColumn("in_analysis", F.greatest(F.when(by_docs, F.col("analysis_d")),
                                                   F.when(by_report, F.col("analysis_v"))))
        a = _has("in_analysis")
        s = s.withColumns({"st_ana": _set(a, 2, "st_ana"), "reset_ana": _set(a, 7, "reset_ana")})
    else:
        a = _has("in_analysis")
        s = s.withColumns({"st_docs": _set(a & (F.col("st_docs") == 1), 3, "st_docs"),
                           "st_ana": _set(a, 2, "st_ana"), "reset_ana": _set(a, 7, "reset_ana")})
    # pass 8: analysis finished at the denial date
    g8 = _has("denied") & (F.col("st_ana") == 2)
    s = s.withColumns({"g8": g8, "st_ana": _set(g8, 3, "st_ana")})
    # pass 9: denied
    d = _has("denied")
    s = s.withColumns({"st_docs": _set(d & (F.col("st_docs") == 1), 3, "st_docs"),
                       "st_res": _set(d, 2 if b else 3, "st_res")})
    if b:
        s = s.withColumn("st_pre", _set(d, 3, "st_pre"))
    # pass 10: analysis finished at the first payment date
    g10 = _has("first_paid") & (F.col("st_ana") == 2)
    s = s.withColumns({"g10": g10, "st_ana": _set(g10, 3, "st_ana")})
    # pass 11: paid; the result details are replaced by the payments
    p = _has("first_paid")
    s = s.withColumns({"st_docs": _set(p & (F.col("st_docs") == 1), 3, "st_docs"),
                       "st_res": _set(p, 3, "st_res"), "reset_res": _set(p, 11, "reset_res")})
    if b:
        s = s.withColumn("st_pre", _set(p, 3, "st_pre"))
    # pass 12: closed
    s = s.withColumn("st_res", _set(_has("closed"), 4, "st_res"))
    return s


def _detail(cond: Column, stage: str, pass_no: int, detail_id: Column | int, date: str, key: str,
            value: Column | None = None) -> Column:
    name, text = DETAILS[key]
    return F.struct(
        cond.alias("keep"), F.lit(stage).alias("etapa"), F.lit(pass_no).alias("pass"),
        (detail_id if isinstance(detail_id, Column) else F.lit(detail_id)).cast("int").alias("id"),
        F.col(date).cast("date").alias("data"), F.lit(name).alias("nome"),
        (F.lit(text) if value is None else F.concat(F.lit(text), value.cast("string"))).alias("descricao"))


def timeline_details(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Every detail a pass emits (one projection over the claim rows), then only those
    not cleared by a later reset, one per (stage, month, name); each payment is one of its own."""
    rural = F.col("rural")
    candidates = F.array(
        _detail(F.lit(True), NOTICE, 0, 1, "dt_aviso_sinistro", "notice"),
        _detail(~is_blank("nr_ptc_aviso"), NOTICE, 0, 2, "dt_aviso_sinistro", "protocol", F.col("nr_ptc_aviso")),
        _detail(F.lit(True), NOTICE, 0, 3, "dt_aviso_sinistro", "claim", F.col("sinistro_id")),
        _detail(F.col("st_pre") > 0, PRE_ANALYSIS, 0, 1, "dt_aviso_sinistro", "pre_analysis"),
        _detail(_has("reopened"), ANALYSIS, 1, 1, "reopened", "reopened"),
        _detail(rural & _has("requested"), INSPECTION, 4, 1, "requested", "inspection_requested"),
        _detail(rural & _has("completed"), INSPECTION, 5, 3, "completed", "inspection_completed"),
        _detail(rural & _has("waived"), INSPECTION, 6, 2, "waived", "inspection_waived"),
        _detail(_has("in_analysis"), ANALYSIS, 7, 1, "in_analysis", "in_analysis"),
        _detail(F.col("g8"), ANALYSIS, 8, 2, "denied", "analysis_finished"),
        _detail(_has("denied"), RESULT, 9, 1, "denied", "denied"),
        _detail(F.col("g10"), ANALYSIS, 10, 2, "first_paid", "analysis_finished"),
        _detail(_has("closed"), RESULT, 12, F.coalesce(F.col("closed_count"), F.lit(0)) + 1, "closed", "closed"),
    )
    emitted = (state.select("sinistro_id", "reset_ana", "reset_res", F.inline(candidates))
               .filter(F.col("keep")).drop("keep"))
    paid = payments.select(
        "sinistro_id", F.lit(RESULT).alias("etapa"), F.lit(11).alias("pass"), F.col("indice").cast("int").alias("id"),
        F.col("data_efetivacao").alias("data"), F.lit(DETAILS["paid"][0]).alias("nome"),
        F.concat(F.lit(DETAILS["paid"][1]), "valor_texto", F.lit(".")).alias("descricao"))
    resets = state.select("sinistro_id", "reset_ana", "reset_res")
    details = emitted.unionByName(paid.join(resets, "sinistro_id"))
    kept = details.filter(
        F.when(F.col("etapa") == ANALYSIS, F.col("pass") >= F.col("reset_ana"))
         .when(F.col("etapa") == RESULT, F.col("pass") >= F.col("reset_res"))
         .otherwise(F.lit(True)))
    kept = kept.withColumn("mes_ano", month_label("data"))
    latest = kept.groupBy("sinistro_id", "etapa", "mes_ano", "nome", payment_number()).agg(
        F.max(F.struct("pass", "id", "data", "descricao")).alias("_d"))
    return latest.select("sinistro_id", "etapa", "mes_ano", "nome", F.col("_d.pass").alias("pass"),
                         F.col("_d.id").alias("id"), F.col("_d.data").alias("data"),
                         F.col("_d.descricao").alias("descricao"))


def _layout(spark, profile: str = "A", categories=None) -> DataFrame:
    if profile == "B":
        rows = [(cat, num, name) for cat in (categories or TIMELINE_LAYOUTS) for num, name in LAYOUT_B]
    else:
        rows = [(cat, num, name) for cat, stages in TIMELINE_LAYOUTS.items() for num, name in stages]
    return spark.createDataFrame(rows, "categoria string, numero int, etapa string")


def timeline_state(scope: DataFrame, milestones: DataFrame, checklist: DataFrame,
                   closed: DataFrame, profile: str = "A", fulfilment: DataFrame | None = None) -> DataFrame:
    """One row per in-scope claim with its milestones, checklist outcome and closing
    count, folded through the passes. Profile B also needs ``fulfilment`` (the
    analysis-after-fulfilment rows, origins D and V); its inspection milestones apply
    to every claim, so ``milestones`` should carry them for all categories."""
    state = (scope.select("sinistro_id", "categoria", "nr_ptc_aviso", "dt_aviso_sinistro")
             .join(milestones.drop("categoria"), "sinistro_id", "left")
             .join(checklist.select("sinistro_id", F.col("complete").alias("checklist_complete")), "sinistro_id", "left")
             .join(closed.select("sinistro_id", F.col("quantidade").alias("closed_count")), "sinistro_id", "left"))
    if profile == "B":
        origins = (fulfilment.groupBy("sinistro_id").agg(
            F.max(F.when(F.col("origem") == "D", F.col("data_evento"))).alias("analysis_d"),
            F.max(F.when(F.col("origem") == "V", F.col("data_evento"))).alias("analysis_v")))
        state = state.drop("in_analysis").join(origins, "sinistro_id", "left").withColumn("rural", F.lit(True))
    else:
        state = state.withColumn("rural", F.col("categoria") == F.lit("RURAL"))
    return fold_statuses(state, profile)


def seed_details(scope: DataFrame) -> DataFrame:
    """Details of a new timeline: the notice stage's details and one placeholder in every
    other stage of the claim's layout (month and name blank, id 0; the analysis
    placeholder carries its own name and text)."""
    notice = timeline_details(
        fold_statuses(scope.select("sinistro_id", "categoria", "nr_ptc_aviso", "dt_aviso_sinistro",
                                   *[F.lit(None).cast("date").alias(c) for c in
                                     ("reopened", "requested", "completed", "waived", "in_analysis", "denied",
                                      "first_paid", "closed")],
                                   F.lit(None).cast("boolean").alias("checklist_complete"),
                                   F.lit(None).cast("long").alias("closed_count"),
                                   (F.col("categoria") == F.lit("RURAL")).alias("rural"))),
        scope.sparkSession.createDataFrame([], "sinistro_id long, indice int, data_efetivacao date, valor_texto string"))
    stages = scope.select("sinistro_id", "categoria").join(F.broadcast(_layout(scope.sparkSession)), "categoria")
    analysis = F.col("etapa") == ANALYSIS
    blanks = stages.filter(F.col("etapa") != NOTICE).select(
        "sinistro_id", "etapa", F.lit("").alias("mes_ano"),
        F.when(analysis, F.lit(ANALYSIS_PLACEHOLDER[0])).otherwise(F.lit("")).alias("nome"),
        F.lit(0).alias("id"), F.lit(0).alias("dia"),
        F.when(analysis, F.lit(ANALYSIS_PLACEHOLDER[1])).otherwise(F.lit("")).alias("descricao"),
        F.lit(0).cast("long").alias("seq"))
    firsts = notice.select("sinistro_id", "etapa", "mes_ano", "nome", "id", F.dayofmonth("data").alias("dia"),
                           "descricao", F.lit(0).cast("long").alias("seq"))
    return firsts.unionByName(blanks)


def detail_rows(state: DataFrame, payments: DataFrame) -> DataFrame:
    """The details of this run as stored rows: (sinistro_id, etapa, mes_ano, nome, id,
    dia, descricao, seq), ``seq`` being the emitting pass."""
    return timeline_details(state, payments).select(
        "sinistro_id", "etapa", "mes_ano", "nome", "id", F.dayofmonth("data").alias("dia"), "descricao",
        F.col("pass").cast("long").alias("seq"))


def carry_previous(previous: DataFrame, current: DataFrame, state: DataFrame) -> DataFrame:
    """Details after a run that starts from stored ``previous`` details: a stored detail
    stays unless this run cleared its stage (analysis or result reset) or re-emits the
    same (stage, month, name); stored placeholders are dropped (rendering adds them back
    to empty stages). Inspection and notice details are never cleared."""
    resets = state.select("sinistro_id", "reset_ana", "reset_res")
    placeholder = (F.col("mes_ano") == F.lit("")) & (F.col("id") == F.lit(0))
    kept = (previous.filter(~placeholder).join(resets, "sinistro_id", "left")
            .filter(~((F.col("etapa") == ANALYSIS) & (F.coalesce(F.col("reset_ana"), F.lit(0)) > 0))
                    & ~((F.col("etapa") == RESULT) & (F.coalesce(F.col("reset_res"), F.lit(0)) > 0)))
            .drop("reset_ana", "reset_res")
            .join(current.select("sinistro_id", "etapa", "mes_ano", "nome"),
                  ["sinistro_id", "etapa", "mes_ano", "nome"], "left_anti"))
    return current.unionByName(kept.select(*current.columns))


def render_timeline(scope: DataFrame, state: DataFrame, details: DataFrame, profile: str = "A") -> DataFrame:
    """Timeline documents from the folded statuses and the detail rows: stages in layout
    order, months newest first (blank last), details by (day, id) descending, both
    renumbered from 1; a stage without details shows its placeholder."""
    status = {NOTICE: F.lit(3), PRE_ANALYSIS: F.col("st_pre"), DOCUMENTS: F.col("st_docs"), INSPECTION: F.col("st_insp"),
              ANALYSIS: F.col("st_ana"), RESULT: F.col("st_res")}
    statuses = state.select("sinistro_id", "categoria", F.inline(F.array(*[
        F.struct(F.lit(name).alias("etapa"), F.lit(STAGE_DESCRIPTIONS.get(name, "")).alias("descricao"), value.alias("status"))
        for name, value in status.items()])))
    layout = _layout(scope.sparkSession, profile)
    if profile == "B":
        layout = layout.select("numero", "etapa").distinct()
        stages = statuses.join(F.broadcast(layout), ["etapa"], "inner")
    else:
        stages = statuses.join(F.broadcast(layout), ["categoria", "etapa"], "inner")

    per_month = details.groupBy("sinistro_id", "etapa", "mes_ano").agg(
        F.sort_array(F.collect_list(F.struct(F.col("dia"), F.col("id"), F.col("nome"), F.col("descricao"))),
                     asc=False).alias("_d"))
    per_month = per_month.select(
        "sinistro_id", "etapa",
        F.struct(F.coalesce(month_sort_key("mes_ano"), F.lit(-1)).alias("_k"), F.col("mes_ano").alias("nome"),
                 F.transform("_d", lambda x, i: x.withField("numeroOrdemExibicao", i + 1)).alias("detalhes")).alias("m"))
    per_stage = per_month.groupBy("sinistro_id", "etapa").agg(F.sort_array(F.collect_list("m"), asc=False).alias("_m"))
    placeholder_month = F.array(F.struct(
        F.lit("").alias("nome"), F.lit(0).alias("numeroOrdemExibicao"),
        F.array(F.struct(F.lit(0).alias("dia"), F.lit(0).alias("id"),
                         F.when(F.col("etapa") == ANALYSIS, F.lit(ANALYSIS_PLACEHOLDER[0])).otherwise(F.lit("")).alias("nome"),
                         F.when(F.col("etapa") == ANALYSIS, F.lit(ANALYSIS_PLACEHOLDER[1])).otherwise(F.lit("")).alias("descricao"),
                         F.lit(0).alias("numeroOrdemExibicao"))).alias("detalhes")))
    months = F.transform("_m", lambda m, i: F.struct(m["nome"].alias("nome"), (i + 1).alias("numeroOrdemExibicao"),
                                                      m["detalhes"].alias("detalhes")))
    full = stages.join(per_stage, ["sinistro_id", "etapa"], "left").select(
        "sinistro_id", F.struct(
            F.col("numero"), F.col("etapa").alias("nome"), F.col("descricao"), F.col("status"),
            F.when(F.col("_m").isNull(), placeholder_month).otherwise(months).alias("mesAno")).alias("stage"))
    timelines = full.groupBy("sinistro_id").agg(F.sort_array(F.collect_list("stage")).alias("etapas"))
    header = scope.select("sinistro_id", F.coalesce(F.col("nr_ptc_aviso"), F.lit("")).alias("numProtocolo"))
    out = timelines.join(header, "sinistro_id")
    doc = F.to_json(F.struct(F.col("numProtocolo"), F.col("sinistro_id").alias("sinistroId"), F.col("etapas")))
    return out.select("sinistro_id", "numProtocolo", "etapas", doc.alias("documento"))


def claim_timeline(scope: DataFrame, milestones: DataFrame, checklist: DataFrame,
                   closed: DataFrame, payments: DataFrame,
                   stage: Callable[[DataFrame], DataFrame] | None = None, profile: str = "A",
                   fulfilment: DataFrame | None = None, previous_details: DataFrame | None = None) -> DataFrame:
    """One timeline per in-scope claim: ``etapas`` (array of stages with status and
    monthly detail groups, in display order) and ``documento`` (its JSON). ``stage``
    materialises the folded one-row-per-claim state, which the details and statuses
    both read. ``previous_details`` (stored detail rows of an earlier run) are carried
    over as :func:`carry_previous` describes."""
    state = timeline_state(scope, milestones, checklist, closed, profile, fulfilment)
    if stage is not None:
        state = stage(state)
    details = detail_rows(state, payments.join(scope.select("sinistro_id"), "sinistro_id", "left_semi"))
    if previous_details is not None:
        details = carry_previous(previous_details, details, state)
    return render_timeline(scope, state, details, profile)


def stage_rows(timelines: DataFrame) -> DataFrame:
    """One row per claim and stage: number, name, status and the details of all months in
    display order, without placeholders."""
    stage = timelines.select("sinistro_id", F.explode("etapas").alias("e"))
    details = F.flatten(F.transform("e.mesAno", lambda month: F.transform(month["detalhes"], lambda d: F.struct(
        month["nome"].alias("mes_ano"), d["dia"].alias("dia"), d["id"].alias("id"), d["nome"].alias("nome")))))
    return stage.select("sinistro_id", "e.numero", F.col("e.nome").alias("etapa"), "e.status",
                        F.filter(details, lambda d: d["mes_ano"] != "").alias("detalhes"))
