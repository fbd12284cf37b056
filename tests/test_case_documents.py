"""Coverages, notice and requirement checklists and draft promotion, on made-up rows
(the test tables carry no coverage, document, requirement or draft tables)."""

import datetime as dt

from kestrel.plans import case_documents as cd
from kestrel.plans import milestones as ms

EV = "evento_id long, sinistro_id long, evento_bb_id long, dt_evento timestamp_ntz, num_recibo long"
T = dt.datetime(2022, 5, 1)


def test_case_coverages_open_only_indexed_from_zero(spark):
    scope = spark.createDataFrame([(1,), (2,)], "sinistro_id long")
    cov = spark.createDataFrame([(1, 30, 5.0, None), (1, 10, 7.0, None), (1, 20, 1.0, T), (3, 10, 1.0, None)],
                                "sinistro_id long, tp_cobertura_id long, val_estimativa double, dt_fim_vigencia timestamp_ntz")
    got = [(r.sinistro_id, r.indice, r.tp_cobertura_id) for r in cd.case_coverages(scope, cov).orderBy("indice").collect()]
    assert got == [(1, 0, 10), (1, 1, 30)]


def test_basic_and_extra_checklists(spark):
    events = spark.createDataFrame([(10, 1, 1100, T, None), (12, 1, 1110, T, None), (20, 2, 1100, T, None)], EV)
    summary = ms.event_summary(events)
    ev_docs = spark.createDataFrame([(10, 7), (10, 5), (10, 5), (20, 5)], "evento_id long, documento_id long")
    docs = spark.createDataFrame([(5, "RG", "identidade"), (7, "CPF", "cadastro"), (1076, "X", "x")],
                                 "documento_id long, nome_exibicao string, descricao_exibicao string")
    basic = cd.claim_basic_checklist(summary, ev_docs, docs)
    got = sorted((r.sinistro_id, r.indice, r.documento_id, r.status) for r in basic.collect())
    assert got == [(1, 0, 5, 4), (1, 1, 7, 4), (2, 0, 5, 1)]
    reqs = spark.createDataFrame([(1, 1, None), (1, 2, T)], "sinistro_id long, seq_exigencia int, dt_atendida timestamp_ntz")
    req_docs = spark.createDataFrame([(1, 1, 1076), (1, 1, 7), (1, 2, 5)],
                                     "sinistro_id long, seq_exigencia int, documento_id long")
    extra = cd.claim_extra_checklist(reqs, req_docs, docs, basic)
    got = sorted((r.indice, r.seq_exigencia, r.documento_id, r.status) for r in extra.collect())
    assert got == [(2, 1, 7, 1), (3, 2, 5, 4)]


def test_draft_promotion_and_retirement(spark):
    claims = spark.createDataFrame([(1, "P1", 70), (2, "  ", 71), (3, None, 72), (4, "P9", 73)],
                                   "sinistro_id long, nr_ptc_aviso string, proposta_id long")
    # made-up stored drafts for the test
    drafts = spark.createDataFrame([("P1", 5, '{"etapas":[]}', "c1"), ("P1", 8, '{"etapas":[1]}', "c2"),
                                    ("  ", 1, "{}", "c"), ("P7", 2, "{}", "c")],
                                   "numeroProtocolo string, codigoAgrupador long, timeline string, checklist string")
    got = {r.sinistro_id: (r.codigoAgrupador, r.promovido) for r in cd.promote_drafts(claims, drafts).collect()}
    assert got == {1: (8, True), 2: (None, False), 3: (None, False), 4: (None, False)}
    muts = sorted((r.kv_key, r.op, r.value) for r in cd.retire_drafts(drafts, claims).collect())
    assert muts == [("draft:P1", "DEL", None), ("draft:P1:idx", "DEL", None), ("draft:all", "SREM", "P1"),
                    ("draft:group:5", "SREM", "P1"), ("draft:group:8", "SREM", "P1"), ("draft:proposal:70", "SREM", "P1")]


def test_claim_number_added_once_and_id_forms_accepted(spark):
    from pyspark.sql import functions as F
    stored = ('{"numProtocolo":"P","sinistroId":12,"etapas":[{"numero":1,"nome":"AVISO","descricao":"","status":3,'
              '"mesAno":[{"nome":"","numeroOrdemExibicao":1,"detalhes":[{"dia":1,"id":1,"nome":"a","descricao":"",'
              '"numeroOrdemExibicao":1}]}]},{"numero":2,"nome":"DOCUMENTOS","descricao":"x","status":0,"mesAno":[]}]}')
    df = spark.createDataFrame([(stored, 77)], "t string, id long")
    once = df.select(cd.add_claim_number(F.col("t"), F.col("id")).alias("t"), "id")
    twice = once.select(cd.add_claim_number(F.col("t"), F.col("id")).alias("t")).collect()[0].t
    assert '"sinistroId":"77"' in twice and twice.count(cd.CLAIM_NUMBER_DETAIL) == 1
    assert '"numero":2,"nome":"DOCUMENTOS","descricao":"x","status":0,"mesAno":[]' in twice
