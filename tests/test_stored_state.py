"""Stored-state operations on hand-made rows: checklist merge, hash patch, state
lookup and timeline detail upsert."""

import datetime as dt

from kestrel.plans import stored_state as st

ITEM = "sinistro_id long, indice int, evento_id long, descricao string, status int"


def test_merge_keeps_final_status_and_adds_slots(spark):
    stored = spark.createDataFrame([(1, 0, 10, "old a", 4), (1, 1, 11, "old b", 1), (1, 2, 12, "old c", 3)], ITEM)
    incoming = spark.createDataFrame([(1, 0, 10, "new a", 1), (1, 1, 11, "new b", 4), (1, 3, 13, "new d", 1)], ITEM)
    got = {r.indice: (r.descricao, r.status, r.origem) for r in st.merge_checklists(stored, incoming).collect()}
    assert got == {0: ("new a", 4, "ambos"), 1: ("new b", 4, "ambos"), 2: ("old c", 3, "armazenado"),
                   3: ("new d", 1, "novo")}


def test_patch_overwrites_only_named_fields(spark):
    stored = spark.createDataFrame([("h:1", "a", "1"), ("h:1", "b", "2"), ("h:2", "a", "x")],
                                   "kv_key string, field string, value string")
    updates = spark.createDataFrame([("h:1", "b", "20", 1), ("h:1", "b", "21", 2), ("h:1", "c", "3", 1)],
                                    "kv_key string, field string, value string, seq long")
    got = {(r.kv_key, r.field): r.value for r in st.patch_hashes(stored, updates).collect()}
    assert got == {("h:1", "a"): "1", ("h:1", "b"): "21", ("h:1", "c"): "3", ("h:2", "a"): "x"}


def test_lookup_reports_missing_hashes(spark):
    keys = spark.createDataFrame([(1,), (2,)], "id long")
    stored = spark.createDataFrame([("c:1", "s", "open")], "kv_key string, field string, value string")
    got = {r.id: (r.existe, r.s, r.t) for r in st.lookup_state(keys, stored, "c:", "id", ["s", "t"]).collect()}
    assert got == {1: (True, "open", None), 2: (False, None, None)}


def test_upsert_replaces_placeholder_and_same_month_name(spark):
    cols = "sinistro_id long, etapa string, mes_ano string, nome string, id int, dia int, descricao string, seq long"
    stored = spark.createDataFrame([(1, "ANALISE", "", "Em análise", 0, 0, "wait", 0),
                                    (1, "RESULTADO", "", "", 0, 0, "", 0)], cols)
    updates = spark.createDataFrame([(1, "ANALISE", "MARÇO/2022", "Em análise", 1, 3, "", 1),
                                     (1, "ANALISE", "MARÇO/2022", "Em análise", 1, 9, "", 7),
                                     (1, "ANALISE", "ABRIL/2022", "Em análise", 1, 2, "", 7)], cols)
    got = sorted((r.etapa, r.mes_ano, r.dia) for r in st.upsert_details(stored, updates).collect())
    assert got == [("ANALISE", "ABRIL/2022", 2), ("ANALISE", "MARÇO/2022", 9), ("RESULTADO", "", 0)]


def test_history_index_follows_sequence_not_date(spark):
    ev = spark.createDataFrame([(5, 1, 1100, dt.datetime(2022, 3, 9)), (3, 1, 1190, dt.datetime(2022, 3, 10)),
                                (3, 1, 1190, dt.datetime(2022, 3, 10)), (9, 1, 7777, dt.datetime(2022, 3, 1))],
                               "evento_id long, sinistro_id long, evento_bb_id long, dt_evento timestamp_ntz")
    got = [(r.indice, r.evento_id, r.nome_evento) for r in st.case_history(ev).orderBy("indice").collect()]
    assert got == [(0, 3, "Reanálise"), (1, 5, "Aviso de sinistro"), (2, 9, st.ROUTINE_EVENT)]
