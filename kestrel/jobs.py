"""Runnable jobs: each function takes a session and the folder holding the source tables
(``<base>/<table>.parquet``) and returns the job's result as a DataFrame.

Job parameters (the evaluation instant, the change window) are keyword arguments with
the defaults used by the scheduled runs. Jobs that write (stage tables, key sets, lake
folders, exports) write under a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import case_documents as cd
from kestrel.plans import catalogue as cat
from kestrel.plans import change_feed as cf
from kestrel.plans import claim_records as rec
from kestrel.plans import claim_views as cv
from kestrel.plans import milestone_state as mst
from kestrel.plans import milestones as ms
from kestrel.plans import packs
from kestrel.plans import scope as sc
from kestrel.plans import service_terms as terms
from kestrel.plans import stored_state as st
from kestrel.plans import timeline as tl
from kestrel.operators import refresh as rf
from kestrel.operators.joins import join_spread
from kestrel.session import hinted_broadcasts_only, scratch_path
from kestrel.streaming import milestones as sm
from kestrel.sources import delimited, extract, lake
from kestrel.sources import keysets as ks
from kestrel.sources import kv
from kestrel.sources.stage import stage_table
from kestrel.sources.tables import Tables, table_path
from kestrel.sources.versioned import VersionedTable

AS_OF = dt.datetime(2023, 1, 1)
WINDOW = (dt.datetime(2022, 10, 1), dt.datetime(2023, 1, 1))


# Catalogue ---------------------------------------------------------------------------

def latest_version(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every plan-service row (newest export of each key)."""
    return cat.current_plan_services(Tables(spark, base).plan_service)


def current_services(spark: SparkSession, base: str) -> DataFrame:
    """Service master snapshot with deletes applied."""
    return cat.current_services(Tables(spark, base).service)


def plan_service_children(spark: SparkSession, base: str) -> DataFrame:
    """Each plan's current services as an ordered array."""
    return cat.plan_service_children(Tables(spark, base).plan_service)


def catalogue_category_list(spark: SparkSession, base: str) -> DataFrame:
    """The global ordered list of service categories in use."""
    return cat.catalogue_category_list(Tables(spark, base).plan_service)


def plan_contract_code(spark: SparkSession, base: str) -> DataFrame:
    """Each plan's contract code from keywords in its name."""
    return cat.plan_contract_code(Tables(spark, base).plan)


def top_plans_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Plans with the catalogue-wide maximum number of current services."""
    return cat.top_plans_with_ties(Tables(spark, base).plan_service)


def plan_documents_flat(spark: SparkSession, base: str) -> DataFrame:
    """Nested plan documents: plan -> services -> questions -> answers."""
    t = Tables(spark, base)
    return cat.plan_documents_flat(t.plan, t.plan_service, t.service, t.question, t.answer, t.plan_exclusion)


def plan_service_terms(spark: SparkSession, base: str) -> DataFrame:
    """What each service of the plans from the assistance load covers and leaves out."""
    t = Tables(spark, base)
    return terms.plan_service_terms(t.plan, t.plan_service, t.service, t.code_name, t.plan_exclusion)


def plan_service_history(spark: SparkSession, base: str) -> DataFrame:
    """The terms that a plan's service had at any past time, as periods."""
    return terms.plan_service_history(Tables(spark, base).plan_service)


def service_questionnaires(spark: SparkSession, base: str) -> DataFrame:
    """The questions of every service with their ordered answers."""
    t = Tables(spark, base)
    return terms.service_questionnaires(t.service, t.question, t.answer, t.code_name)


# Claims: scope -----------------------------------------------------------------------

def _scope(t: Tables, as_of=AS_OF, rules=sc.SCOPE_RULES) -> DataFrame:
    return sc.claim_scope(t.claim, t.contract, t.amendment, as_of, rules)


def claim_scope(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """In-scope claims, materialised once as a stage table for the lifecycle jobs."""
    t = Tables(spark, base)
    return stage_table(_scope(t, as_of), scratch_path(spark, "claim_scope"))


def validity_extended(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Policies in force after end-moving amendments."""
    t = Tables(spark, base)
    return sc.validity_extended(t.contract, t.amendment, as_of)


def validity_renewed(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Enrolments in force for a year and a day after their last renewal."""
    t = Tables(spark, base)
    return sc.validity_renewed(t.contract, t.amendment, as_of)


def claims_valid_at(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Claims joined to their contract period valid at ``as_of``."""
    t = Tables(spark, base)
    return sc.claims_valid_at(t.claim, t.contract, as_of)


# Claims: milestones ------------------------------------------------------------------

def _stager(spark: SparkSession, name: str):
    """Materialise an intermediate table once, under the shared scratch folder."""
    def stage(df: DataFrame) -> DataFrame:
        return stage_table(df, scratch_path(spark, name))
    return stage


def _summary(t: Tables) -> DataFrame:
    return ms.event_summary(t.claim_event)


def first_notice(spark: SparkSession, base: str) -> DataFrame:
    """Each claim's first notice by event sequence."""
    return ms.first_notice(_summary(Tables(spark, base)))


def repeated_notices(spark: SparkSession, base: str) -> DataFrame:
    """Claims notified more than once."""
    return ms.repeated_notices(_summary(Tables(spark, base)))


def claim_reopened(spark: SparkSession, base: str) -> DataFrame:
    """Day of each claim's latest reopening."""
    return ms.claim_reopened(_summary(Tables(spark, base)))


def claim_denied(spark: SparkSession, base: str) -> DataFrame:
    """Each claim's standing last denial."""
    return ms.claim_denied(_summary(Tables(spark, base)))


def inspection_requested(spark: SparkSession, base: str) -> DataFrame:
    """Latest inspection request unless superseded on a later day."""
    t = Tables(spark, base)
    return ms.inspection_requested(ms.inspection_summary(t.claim_inspection), _summary(t))


def inspection_completed(spark: SparkSession, base: str) -> DataFrame:
    """Report day of the latest inspection request unless superseded."""
    t = Tables(spark, base)
    return ms.inspection_completed(ms.inspection_summary(t.claim_inspection), _summary(t))


def effective_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payment events backed by an effective indemnity payment."""
    t = Tables(spark, base)
    return ms.effective_payments(t.claim_event, t.claim_payment, _summary(t))


def inspection_waived(spark: SparkSession, base: str) -> DataFrame:
    """Pending inspections overtaken by a payment or a standing denial."""
    t = Tables(spark, base)
    parts = ms.milestone_parts(t.claim, t.claim_event, t.claim_payment, t.claim_inspection)
    return parts.waived


def analysis_after_receipt(spark: SparkSession, base: str) -> DataFrame:
    """Entry into analysis after the first documents were received."""
    t = Tables(spark, base)
    summary = _summary(t)
    return ms.analysis_after_receipt(ms.fulfilment_days(t.claim_event, summary))


def analysis_after_fulfilment(spark: SparkSession, base: str) -> DataFrame:
    """Entry into analysis after all requests were fulfilled, or after the inspection report."""
    t = Tables(spark, base)
    summary = _summary(t)
    completed = ms.inspection_completed(ms.inspection_summary(t.claim_inspection), summary)
    return ms.analysis_after_fulfilment(ms.fulfilment_days(t.claim_event, summary), completed)


def claim_closed(spark: SparkSession, base: str) -> DataFrame:
    """Closure day and result-entry count of closed claims."""
    t = Tables(spark, base)
    parts = ms.milestone_parts(t.claim, t.claim_event, t.claim_payment, t.claim_inspection)
    return parts.closed


def claim_paid_total(spark: SparkSession, base: str) -> DataFrame:
    """Total effective indemnity paid per claim."""
    t = Tables(spark, base)
    return ms.claim_paid_total(t.claim, t.claim_payment)


def claim_milestones(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One milestone summary row per in-scope claim."""
    t = Tables(spark, base)
    scope = stage_table(_scope(t, as_of), scratch_path(spark, "claim_scope"))
    parts = ms.milestone_parts(t.claim, t.claim_event, t.claim_payment, t.claim_inspection,
                               stage=_stager(spark, "event_summary"))
    return ms.claim_milestones(scope, parts)


# Claims: serving views ---------------------------------------------------------------

def claim_header(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Display header of each in-scope claim."""
    return cv.claim_header(_scope(Tables(spark, base), as_of))


def claim_kv_hashes(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """In-scope claims as key-value hashes."""
    return cv.claim_kv_hashes(_scope(Tables(spark, base), as_of))


def claim_kv_indexes(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Membership sets indexing the in-scope claims."""
    return cv.claim_kv_indexes(_scope(Tables(spark, base), as_of))


def request_text(spark: SparkSession, base: str) -> DataFrame:
    """Text of each document request."""
    t = Tables(spark, base)
    return cv.request_text(t.event_line, t.claim_event)


def claim_request_checklist(spark: SparkSession, base: str) -> DataFrame:
    """Document checklist items built from request events with text."""
    t = Tables(spark, base)
    return cv.claim_request_checklist(cv.request_text(t.event_line, t.claim_event), _summary(t))


def checklist_complete(spark: SparkSession, base: str) -> DataFrame:
    """Whether each claim's checklist has no pending document."""
    t = Tables(spark, base)
    return cv.checklist_outcome(t.event_line, t.claim_event, _summary(t))


def claim_timeline_seed(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Initial timeline stages of in-scope claims without a stored timeline."""
    return cv.claim_timeline_seed(_scope(Tables(spark, base), as_of))


def claim_timeline_payments(spark: SparkSession, base: str) -> DataFrame:
    """Numbered, formatted result-stage entries of paid claims."""
    return cv.claim_timeline_payments(effective_payments(spark, base))


def claim_record(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Each in-scope claim's external id, open estimate, paid total and open coverages."""
    t = Tables(spark, base)
    return rec.claim_record(_scope(t, as_of), t.claim_child, t.claim_payment)


def claim_document_checklist(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The documents of each in-scope claim's first notice and of its later requirements."""
    t = Tables(spark, base)
    return rec.claim_document_checklist(_scope(t, as_of), _summary(t), t.claim_child, t.code_name)


def claim_basic_checklist(spark: SparkSession, base: str) -> DataFrame:
    """The documents that each claim's first notice asks for."""
    t = Tables(spark, base)
    return cd.claim_basic_checklist(_summary(t), t.claim_child.filter("fonte = 'event_document' and documento_id is not null"),
                                    _document_names(t, "document"))


def claim_extra_checklist(spark: SparkSession, base: str) -> DataFrame:
    """The documents of each claim's requirements, in slots after those of its first notice."""
    t = Tables(spark, base)
    key = ["sinistro_id", "seq_exigencia"]
    requirements = t.claim_child.filter("fonte = 'requirement'").groupBy(*key).agg(F.max("dt_atendida").alias("dt_atendida"))
    return cd.claim_extra_checklist(requirements, t.claim_child.filter("fonte = 'requirement_document' and documento_id is not null"),
                                    _document_names(t, "document_type"), claim_basic_checklist(spark, base))


def _document_names(t: Tables, kind: str) -> DataFrame:
    return t.code_name.filter(F.col("fonte") == kind).dropDuplicates(["codigo"]).select(
        F.col("codigo").alias("documento_id"), F.col("nome").alias("nome_exibicao"), F.col("descricao").alias("descricao_exibicao"))


def claim_turnaround(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Claims paid, denied and closed per category and month of notice, and how long closing took."""
    milestones = stage_table(claim_milestones(spark, base, as_of), scratch_path(spark, "milestones"))
    return rec.claim_turnaround(milestones, Tables(spark, base).claim)


# Change propagation ------------------------------------------------------------------

def _catalogue_tables(t: Tables, manifest: cf.Manifest = cf.CATALOGUE) -> dict[str, DataFrame]:
    return {name: t[name] for name in manifest.tables}


def require_tables(spark: SparkSession, base: str, names) -> None:
    """Fail when a source table is missing, instead of treating it as unchanged."""
    from pyspark.errors import AnalysisException
    for name in names:
        try:
            Tables(spark, base)[name].schema
        except AnalysisException as exc:
            raise FileNotFoundError(f"source table {name!r} is missing under {base}") from exc


def changed_plans(spark: SparkSession, base: str, lo, hi, keys_path: str) -> DataFrame:
    """Write the plan ids whose documents must be rebuilt for exports in ``(lo, hi]``
    (replacing the previous key set; an empty typed set when nothing changed) and return
    the written set."""
    t = Tables(spark, base)
    roots = cf.changed_roots(cf.CATALOGUE, _catalogue_tables(t), lo, hi)
    ks.key_set_sink(roots, keys_path)
    return ks.key_set_scan(spark, keys_path, ks.key_schema(cf.CATALOGUE.root_key))


def changed_plans_window(spark: SparkSession, base: str, window=WINDOW) -> DataFrame:
    """Plans to rebuild because a catalogue row at any depth changed in the window."""
    return changed_plans(spark, base, window[0], window[1], scratch_path(spark, "changed_plans"))


def plans_from_key_folder(spark: SparkSession, base: str, key_dir: str | None, out_path: str,
                          manifest: cf.Manifest = cf.CATALOGUE) -> DataFrame:
    """Plan ids reached from per-table changed-key files under ``key_dir/<table>`` (each
    read with a declared one-column schema; missing or empty folders mean no change),
    written as a gzip Parquet key set and returned."""
    t = Tables(spark, base)
    seeds = {}
    for name, pk in manifest.tables.items():
        path = f"{key_dir.rstrip('/')}/{name}" if key_dir else None
        seeds[name] = ks.key_set_scan(spark, path, ks.key_schema(pk[0]))
    roots = cf.roots_from_key_files(manifest, _catalogue_tables(t, manifest), seeds)
    ks.key_set_sink(roots, out_path, compression="gzip")
    return ks.key_set_scan(spark, out_path, ks.key_schema(manifest.root_key))


def advance_watermark(spark: SparkSession, base: str, state_path: str, keys_path: str, upper,
                      entity: str = "plan", default_bound=dt.datetime(2020, 9, 22)) -> DataFrame:
    """Run the changed-plan job from the stored bound to ``upper``: write the key set,
    then record ``upper`` as the new bound. A missing source table fails the run before
    anything is written; a failed key write leaves the old bound. Returns the state."""
    require_tables(spark, base, cf.CATALOGUE.tables)
    marks = ks.read_marks(spark, state_path).filter(F.col("entity") == F.lit(entity)).collect()
    bound = marks[0]["data_exportacao"] if marks else default_bound
    changed_plans(spark, base, bound, upper, keys_path)
    ks.append_mark(spark, state_path, entity, upper)
    return ks.read_marks(spark, state_path)


def watermark_advance(spark: SparkSession, base: str, upper=WINDOW[1]) -> DataFrame:
    """The changed-plan job driven by a high-water-mark state table."""
    state = scratch_path(spark, "watermark_state")
    return advance_watermark(spark, base, state, scratch_path(spark, "changed_plans"), upper)


def changed_claims(spark: SparkSession, base: str, lo, hi, keys_path: str) -> DataFrame:
    """Write (replacing) and return the claims with event rows exported in ``(lo, hi]``."""
    events = cf.change_window(Tables(spark, base).claim_event, lo, hi)
    ks.key_set_sink(events.select("sinistro_id").distinct(), keys_path)
    return ks.key_set_scan(spark, keys_path, ks.key_schema("sinistro_id"))


def changed_claims_window(spark: SparkSession, base: str, window=WINDOW) -> DataFrame:
    """Claims whose lifecycle documents must be rebuilt for exports in the window."""
    return changed_claims(spark, base, window[0], window[1], scratch_path(spark, "changed_claims"))


# Incremental lifecycle ---------------------------------------------------------------

def _events_of(events: DataFrame, claims: DataFrame | None) -> DataFrame:
    """The events of ``claims`` (all when None)."""
    return events if claims is None else join_spread(events, claims.select("sinistro_id"), "sinistro_id", "evento_id", "left_semi")


def milestones_for(t: Tables, as_of=AS_OF, events: DataFrame | None = None,
                   claims_subset: DataFrame | None = None) -> DataFrame:
    """Milestones of the in-scope claims, optionally from another event table and only
    for the claims in ``claims_subset`` (every input is semi-joined to it first; each
    claim's milestones depend on that claim's rows only). Events that several steps use are
    written once, so that the whole log is not read for each."""
    events = (t.claim_event if events is None else events).select("sinistro_id", "evento_id", "evento_bb_id", "dt_evento", "num_recibo")
    stage_events = _stager(t.spark, "milestone_events")
    if claims_subset is None:
        compared = stage_events(events.filter(mst.stored_kinds()))
    else:
        events = compared = stage_events(_events_of(events, claims_subset))

    def only(df: DataFrame) -> DataFrame:
        return df if claims_subset is None else df.join(claims_subset, "sinistro_id", "left_semi")

    scope = only(_scope(t, as_of))
    parts = ms.milestone_parts(only(t.claim), events, only(t.claim_payment), only(t.claim_inspection),
                               stage=_stager(t.spark, "event_summary"), compared=compared)
    return ms.claim_milestones(scope, parts)


def refresh_milestones(spark: SparkSession, base: str, summary: VersionedTable, changed: DataFrame, as_of=AS_OF) -> DataFrame:
    """Recompute the milestones of the changed claims on the full tables and add them to the
    stored summary as a new version. Only the buckets of changed claims are written; a run
    that fails leaves the version before."""
    keys = changed.select("sinistro_id").distinct()
    return summary.update(milestones_for(Tables(spark, base), as_of, claims_subset=keys), keys)


def claim_lifecycle_incremental(spark: SparkSession, base: str, window=(WINDOW[0], None),
                                as_of=AS_OF) -> DataFrame:
    """Milestones refreshed only for claims touched by exports in the window: the
    previous summary is the one built from events exported up to the window start.

    The default window is open-ended, so every row exported after the previous summary
    (including rows that arrive after the nominal end of the period) refreshes its claim
    and the result equals a full rebuild."""
    t = Tables(spark, base)
    lo, hi = window
    before = milestones_for(t, as_of, events=t.claim_event.filter(F.col("data_exportacao") <= sc.ts_literal(lo)))
    summary = VersionedTable(spark, scratch_path(spark, "milestones"), "sinistro_id", before.schema)
    summary.update(before)
    return refresh_milestones(spark, base, summary, changed_claims(spark, base, lo, hi, scratch_path(spark, "changed_claims")), as_of)


# Landing, extracts and exports -------------------------------------------------------

def lake_ingest(spark: SparkSession, base: str, table: str = "claim_event", db: str = "claims") -> DataFrame:
    """Append the landed ``table`` batch to the lake (partitioned by export year and
    month), register the lake table by name and log the batch as processed (ingesting
    the same batch again into this lake appends nothing)."""
    root = scratch_path(spark, "lake")
    log = f"{root}/_processed"
    lake.ingest_batch(spark, table_path(base, table), root, db, table, log)
    return lake.register_lake_table(spark, f"{db}_{table}", lake.lake_path(root, db, table))


def table_extract(spark: SparkSession, base: str, window=(dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)),
                  op: str = "U", as_of=AS_OF, fmt: str = "parquet") -> DataFrame:
    """Claims notified in ``[start, end)``, tagged as changes, written sorted by id."""
    claims = Tables(spark, base).claim
    cond = (F.col("dt_aviso_sinistro") >= sc.ts_literal(window[0])) & (F.col("dt_aviso_sinistro") < sc.ts_literal(window[1]))
    path = scratch_path(spark, "extract") + "/claim"
    extract.table_extract(claims, cond, op, as_of, ["sinistro_id"], path, fmt)
    return spark.read.parquet(path)


def delimited_export(spark: SparkSession, base: str) -> DataFrame:
    """Request text lines exported as section-sign delimited text; returns the records."""
    lines = Tables(spark, base).event_line
    cols = ["evento_id", "seq_detalhe", "descricao"]
    delimited.delimited_export(lines, cols, scratch_path(spark, "export") + "/event_line")
    return delimited.delimited_records(lines, cols, keep=["evento_id", "seq_detalhe"])


def normalize_types(spark: SparkSession, base: str, table: str = "claim_event") -> DataFrame:
    """A landed batch with unsigned bytes widened and binary text decoded."""
    return lake.normalize_types(Tables(spark, base)[table])


# Streams -----------------------------------------------------------------------------

def _landed(spark: SparkSession, schema, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Landed files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_claim_stream(spark: SparkSession, base: str, landing_dir: str, state_dir: str, checkpoint: str,
                     build, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume newly landed claim-event files, rebuilding ``build(events, claims)`` for
    the claims each batch touches; returns the current row of every claim."""
    schema = Tables(spark, base).claim_event.schema
    sm.maintain_summaries(spark, _landed(spark, schema, landing_dir, max_files_per_trigger), state_dir, checkpoint, build, schema)
    return sm.current_versions(spark, f"{state_dir}/summary")


def _run_merged_stream(spark: SparkSession, base: str, landing_dir: str, state_dir: str, checkpoint: str, as_of,
                       max_files_per_trigger: int | None, rows_of, lines: DataFrame | None = None) -> DataFrame:
    """Merge landed claim-event files into one state row per claim; ``rows_of(scope, state, parts,
    history)`` returns the rows to publish for the claims of a batch."""
    t = Tables(spark, base)
    schema = t.claim_event.schema
    with hinted_broadcasts_only(spark):
        scope = stage_table(_scope(t, as_of), scratch_path(spark, "claim_scope"))

    def advance(state: DataFrame | None, batch: DataFrame, history) -> DataFrame:
        state = spark.createDataFrame([], mst.STATE) if state is None else state
        return mst.advance(state, batch, history, t.claim_payment, lines=lines)

    def summarise(state: DataFrame, claims: DataFrame | None, history) -> DataFrame:
        if claims is not None:  # only claims in scope are published; every milestone reads these rows again
            state = stage_table(state.join(scope, "sinistro_id", "left_semi"), scratch_path(spark, "published-state"))
            claims = state.select("sinistro_id")

        def only(df: DataFrame) -> DataFrame:
            return df if claims is None else df.join(claims, "sinistro_id", "left_semi")
        return rows_of(only(scope), state, mst.parts_from_state(state, only(t.claim), only(t.claim_inspection)), history)

    sm.maintain_milestones(spark, _landed(spark, schema, landing_dir, max_files_per_trigger), state_dir, checkpoint, schema,
                           advance, summarise, mst.stored_kinds())
    return sm.current_versions(spark, f"{state_dir}/summary")


def run_milestone_stream(spark: SparkSession, base: str, landing_dir: str, state_dir: str,
                         checkpoint: str, as_of=AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Milestone summaries kept current from landed claim-event files. Each batch is merged into
    the state of its claims; earlier events are read only where a threshold moved past some."""
    return _run_merged_stream(spark, base, landing_dir, state_dir, checkpoint, as_of, max_files_per_trigger,
                              lambda scope, state, parts, history: ms.claim_milestones(scope, parts))


def run_timeline_stream(spark: SparkSession, base: str, landing_dir: str, state_dir: str,
                        checkpoint: str, as_of=AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim timelines kept current from landed claim-event files. Batches are merged as in
    :func:`run_milestone_stream`; besides, the earlier payments of a batch's paid claims are read,
    since a timeline lists them all. The text lines of a document request must be there when the
    request arrives."""
    t = Tables(spark, base)

    def timelines(scope: DataFrame, state: DataFrame, parts: ms.MilestoneParts, history) -> DataFrame:
        paid = state.filter("payments > 0")
        payments = ms.effective_payments(history(paid.select("sinistro_id")), t.claim_payment, paid)
        return tl.claim_timeline(scope, ms.claim_milestones(scope, parts), mst.checklist_from_state(state), parts.closed,
                                 cv.numbered_payments(payments), stage=_stager(spark, "timeline_state"))

    return _run_merged_stream(spark, base, landing_dir, state_dir, checkpoint, as_of, max_files_per_trigger, timelines, t.event_line)


# Key-value publishing ----------------------------------------------------------------

def plan_kv_documents(spark: SparkSession, base: str, batch_size: int = kv.BATCH_SIZE,
                      client_factory=kv.DryRun) -> DataFrame:
    """Plan documents as ``plan-<id>`` -> JSON (the lowest-id top plan also under
    ``plan-top``), published in transactions of ``batch_size``; returns the
    documents as stored before they were sent. Published documents leave the items that a
    service excludes null."""
    t = Tables(spark, base)
    docs = cat.plan_documents_flat(t.plan, t.plan_service, t.service, t.question, t.answer)
    docs = cat.plan_kv_documents(cat.conform_documents(docs))
    published = stage_table(kv.as_mutations(docs, "SET", value="kv_value"), scratch_path(spark, "plan_kv"))
    kv.publish(published, client_factory, batch_size)
    return published.select("kv_key", F.col("value").alias("kv_value"))


def claim_mutations(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hash fields and index-set memberships of the in-scope claims as mutations."""
    scope = _scope(Tables(spark, base), as_of)
    hashes = kv.as_mutations(cv.claim_kv_hashes(scope), "HSET", field="field", value="value")
    sets = kv.as_mutations(cv.claim_kv_indexes(scope), "SADD", value="member", seq=1)
    return hashes.unionByName(sets)


def kv_publish(spark: SparkSession, base: str, batch_size: int = kv.BATCH_SIZE, client_factory=kv.DryRun) -> DataFrame:
    """Publish the claim hashes and index sets in ordered transactions; returns the
    mutations as stored before they were sent."""
    published = stage_table(claim_mutations(spark, base), scratch_path(spark, "claim_kv"))
    kv.publish(published, client_factory, batch_size)
    return published


# Timelines ---------------------------------------------------------------------------

def _timeline_inputs(t: Tables, as_of=AS_OF, events: DataFrame | None = None,
                     claims_subset: DataFrame | None = None, profile: str = "A"):
    events = t.claim_event if events is None else events

    def only(df: DataFrame) -> DataFrame:
        return df if claims_subset is None else df.join(claims_subset, "sinistro_id", "left_semi")

    scope = only(_scope(t, as_of, sc.SCOPE_RULES_HOME_RURAL if profile == "B" else sc.SCOPE_RULES))
    ev = _events_of(events, claims_subset)
    parts = ms.milestone_parts(only(t.claim), ev, only(t.claim_payment), only(t.claim_inspection),
                               stage=_stager(t.spark, "event_summary"))
    milestones = ms.claim_milestones(scope, parts, None if profile == "B" else (sc.RURAL,))
    checklist = cv.checklist_outcome(t.event_line, ev, parts.summary)
    payments = cv.numbered_payments(parts.effective)
    return scope, milestones, checklist, parts.closed, payments, parts.after_fulfilment


def timelines_for(t: Tables, as_of=AS_OF, events: DataFrame | None = None,
                  claims_subset: DataFrame | None = None, profile: str = "A",
                  previous_details: DataFrame | None = None) -> DataFrame:
    """Timelines of the in-scope claims (optionally from another event table and only
    for ``claims_subset``), from their milestones, request checklist and payments.
    Profile ``B`` takes home and rural claims and uses the six-stage layout with pre-analysis, inspection milestones for
    every claim and entry into analysis by fulfilment or inspection report.
    ``previous_details`` are the stored detail rows of an earlier run."""
    scope, milestones, checklist, closed, payments, fulfilment = _timeline_inputs(t, as_of, events, claims_subset,
                                                                                  profile)
    return tl.claim_timeline(scope, milestones, checklist, closed, payments,
                             stage=_stager(t.spark, "timeline_state"), profile=profile,
                             fulfilment=fulfilment, previous_details=previous_details)


def timeline_details_for(t: Tables, as_of=AS_OF, events: DataFrame | None = None, profile: str = "A") -> DataFrame:
    """The detail rows a timeline run stores."""
    scope, milestones, checklist, closed, payments, fulfilment = _timeline_inputs(t, as_of, events, None, profile)
    state = _stager(t.spark, "timeline_state")(tl.timeline_state(scope, milestones, checklist, closed, profile, fulfilment))
    return tl.detail_rows(state, payments.join(scope.select("sinistro_id"), "sinistro_id", "left_semi"))


def claim_timeline_series(spark: SparkSession, base: str, since=WINDOW[0]) -> DataFrame:
    """Timelines of a run that starts from the details stored by the run at ``since``
    (events exported up to then): stored inspection and notice details stay, stored
    analysis and result details stay unless this run clears their stage."""
    t = Tables(spark, base)
    before = t.claim_event.filter(F.col("data_exportacao") <= sc.ts_literal(since))
    stored = stage_table(timeline_details_for(t, events=before), scratch_path(spark, "timeline_details"))
    return timelines_for(t, previous_details=stored)


def claim_timeline(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Each in-scope claim's staged timeline document."""
    return timelines_for(Tables(spark, base), as_of)


def home_rural_timeline(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Timeline documents of claims on home and rural property, with a pre-analysis stage.
    Their covers are in a contract table of their own."""
    t = Tables(spark, base)
    return timelines_for(t.replaced(contract=t.home_contract), as_of, profile="B")


def home_claim_timeline(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The stages of :func:`home_rural_timeline` as rows, with their details in display order
    (an empty array if a stage has none yet)."""
    documents = stage_table(home_rural_timeline(spark, base, as_of), scratch_path(spark, "home-timelines"))
    t = Tables(spark, base)
    scope = _scope(t.replaced(contract=t.home_contract), as_of, sc.SCOPE_RULES_HOME_RURAL)
    return tl.stage_rows(documents).join(scope.select("sinistro_id", "categoria"), "sinistro_id").select(
        "sinistro_id", "categoria", "numero", "etapa", "status", "detalhes")


# Stored state ------------------------------------------------------------------------

def case_history(spark: SparkSession, base: str) -> DataFrame:
    """Each claim's event history with event names, indexed from 0 by sequence."""
    return st.case_history(Tables(spark, base).claim_event)


def case_coverages(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Open coverages of the in-scope claims, indexed from 0 by coverage id."""
    t = Tables(spark, base)
    return cd.case_coverages(_scope(t, as_of), t.claim_child.filter(F.col("fonte") == "coverage"))


def claim_kv_children(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """History and coverage child hashes of the in-scope claims, and the indexed list
    fields on each claim hash."""
    t = Tables(spark, base)
    history = st.case_history(t.claim_event.join(_scope(t, as_of).select("sinistro_id"), "sinistro_id", "left_semi"))
    return (st.kv_children(history, "claim", "sinistro_id", "historico")
            .unionByName(st.kv_children(case_coverages(spark, base, as_of), "claim", "sinistro_id", "coberturas")))


def checklist_merge(spark: SparkSession, base: str, previous_bound=WINDOW[0]) -> DataFrame:
    """The checklist stored by the run at ``previous_bound`` (events exported up to it)
    merged with the checklist built from all events."""
    t = Tables(spark, base)
    before = t.claim_event.filter(F.col("data_exportacao") <= sc.ts_literal(previous_bound))
    stored = cv.claim_request_checklist(cv.request_text(t.event_line, before), ms.event_summary(before))
    incoming = claim_request_checklist(spark, base)
    return st.merge_checklists(stored, incoming)


def _milestone_fields(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    m = milestones_for(Tables(spark, base), as_of).drop("categoria")
    return cv.kv_hashes(m, "claim", "sinistro_id").withColumn("seq", F.lit(1).cast("long"))


def kv_patch(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Stored claim hashes patched with the milestone fields of the latest run."""
    stored = claim_kv_hashes(spark, base, as_of)
    return st.patch_hashes(stored, _milestone_fields(spark, base, as_of))


def kv_state_lookup(spark: SparkSession, base: str, previous_as_of=WINDOW[0], as_of=AS_OF) -> DataFrame:
    """For each claim in scope now: whether the previous run stored a hash for it, and
    the stored status, protocol and requester."""
    t = Tables(spark, base)
    stored = cv.claim_kv_hashes(_scope(t, previous_as_of))
    return st.lookup_state(_scope(t, as_of), stored, "claim:", "sinistro_id",
                           ["situacao", "nr_ptc_aviso", "requester"])


def timeline_detail_upsert(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Seeded timeline details upserted with every detail the milestone passes emit."""
    t = Tables(spark, base)
    scope = _scope(t, as_of)
    parts = ms.milestone_parts(t.claim, t.claim_event, t.claim_payment, t.claim_inspection,
                               stage=_stager(spark, "event_summary"))
    checklist = cv.checklist_outcome(t.event_line, t.claim_event, parts.summary)
    state = _stager(spark, "timeline_state")(tl.timeline_state(scope, ms.claim_milestones(scope, parts), checklist, parts.closed))
    details = tl.timeline_details(state, cv.numbered_payments(parts.effective).join(scope.select("sinistro_id"),
                                                                                     "sinistro_id", "left_semi"))
    updates = details.filter(F.col("pass") > 0).select(
        "sinistro_id", "etapa", "mes_ano", "nome", "id", F.dayofmonth("data").alias("dia"), "descricao",
        F.col("pass").cast("long").alias("seq"))
    return st.upsert_details(tl.seed_details(scope), updates)


def plan_documents_categorised(spark: SparkSession, base: str) -> DataFrame:
    """Plan documents with services grouped by category (plan matched on id and start)."""
    t = Tables(spark, base)
    return cat.plan_documents_categorised(t.plan, t.plan_service, t.service, t.question, t.answer, t.code_name, t.plan_exclusion)


def plan_documents_incremental(spark: SparkSession, base: str, since=WINDOW[0]) -> DataFrame:
    """Plan documents refreshed incrementally: the documents built from rows exported up
    to ``since`` are kept for plans no later row reaches, and rebuilt on the full tables
    for the plans the change walk returns (the root semi join restricts the rebuild)."""
    t = Tables(spark, base)
    tables = _catalogue_tables(t, cf.PLAN_DOCUMENTS)
    before = {name: cf.change_window(df, None, since) for name, df in tables.items()}
    previous = stage_table(cat.plan_documents_flat(before["plan"], before["plan_service"], before["service"],
                                                   before["question"], before["answer"], before["plan_exclusion"]),
                           scratch_path(spark, "plan_documents_previous"))
    keys_path = scratch_path(spark, "changed_plans")
    root = cf.PLAN_DOCUMENTS.root_key
    ks.key_set_sink(cf.changed_roots(cf.PLAN_DOCUMENTS, tables, since, None), keys_path)
    changed = ks.key_set_scan(spark, keys_path, ks.key_schema(root))
    rebuilt = cat.plan_documents_flat(t.plan.join(changed, root, "left_semi"),
                                      t.plan_service.join(changed, root, "left_semi"),
                                      t.service, t.question, t.answer, t.plan_exclusion)
    out = rf.incremental_refresh(previous, rebuilt, changed.withColumnRenamed(root, "planoId"), ["planoId"])
    return stage_table(out, scratch_path(spark, "plan_documents"))


def plan_documents_sql_pack(spark: SparkSession, base: str) -> DataFrame:
    """Flat plan documents built from configuration: manifest views with a version rank
    and named Spark SQL stages."""
    return packs.plan_documents_from_pack(spark, base)


def claim_kv_changes(spark: SparkSession, base: str, previous_as_of=WINDOW[0], as_of=AS_OF) -> DataFrame:
    """Only the mutations that bring the claim hashes and index sets published by the run
    at ``previous_as_of`` up to date at ``as_of``: changed or new fields, deleted fields,
    added and removed set members."""
    t = Tables(spark, base)
    old_scope, new_scope = _scope(t, previous_as_of), _scope(t, as_of)
    hashes = kv.hash_changes(cv.claim_kv_hashes(old_scope), cv.claim_kv_hashes(new_scope))
    sets = kv.set_changes(cv.claim_kv_indexes(old_scope), cv.claim_kv_indexes(new_scope), seq=1)
    return hashes.unionByName(sets)
