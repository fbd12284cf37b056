"""Timeline passes on hand-made milestone rows, for both layouts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.plans import timeline as tl
from kestrel.sources.tables import Tables

D = dt.date(2022, 3, 1)
COLS = ("sinistro_id long, categoria string, nr_ptc_aviso string, dt_aviso_sinistro timestamp_ntz, "
        "reopened date, requested date, completed date, waived date, in_analysis date, denied date, "
        "first_paid date, closed date, checklist_complete boolean, closed_count long, rural boolean")


def _state(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_profile_a_passes(spark):
    t0 = dt.datetime(2022, 1, 5)
    rows = [
        # reopened then entered analysis: analysis 2, documents untouched (0)
        (1, "VIDA", "P", t0, D, None, None, None, D, None, None, None, None, None, False),
        # pending checklist, denied: documents 1 -> 3, result 3, analysis not 2 so not finished
        (2, "VIDA", "P", t0, None, None, None, None, None, D, None, None, False, 1, False),
        # rural: inspection requested then completed; paid and closed
        (3, "RURAL", " ", t0, None, D, D, None, D, None, D, D, True, 2, True),
    ]
    s = {r.sinistro_id: r for r in tl.fold_statuses(_state(spark, rows)).collect()}
    assert (s[1].st_docs, s[1].st_ana, s[1].reset_ana, s[1].st_res) == (0, 2, 7, 0)
    assert (s[2].st_docs, s[2].st_ana, s[2].st_res, s[2].g8) == (3, 0, 3, False)
    assert (s[3].st_docs, s[3].st_insp, s[3].st_ana, s[3].st_res, s[3].g10, s[3].reset_res) == (3, 3, 3, 4, True, 11)


def test_profile_b_passes(spark):
    t0 = dt.datetime(2022, 1, 5)
    rows = [
        # pending checklist clears a started analysis; inspection requested
        (1, "RURAL", "P", t0, D, D, None, None, None, None, None, None, False, None, True),
        # fulfilled requests (origin D) while inspection is not waiting: analysis starts
        (2, "RURAL", "P", t0, None, None, None, None, None, D, None, None, True, 1, True),
    ]
    state = (_state(spark, rows).drop("in_analysis")
             .withColumn("analysis_d", F.when(F.col("sinistro_id") == 2, F.lit(D)))
             .withColumn("analysis_v", F.lit(None).cast("date")))
    s = {r.sinistro_id: r for r in tl.fold_statuses(state, "B").collect()}
    assert (s[1].st_pre, s[1].st_docs, s[1].st_ana, s[1].reset_ana, s[1].st_insp) == (3, 1, 0, 2, 2)
    assert (s[2].st_pre, s[2].st_ana, s[2].st_res, s[2].reset_ana) == (3, 3, 2, 7)


def test_carry_previous_keeps_uncleared_stored_details(spark):
    cols = "sinistro_id long, etapa string, mes_ano string, nome string, id int, dia int, descricao string, seq long"
    previous = spark.createDataFrame([
        (1, "Vistoria", "MARÇO/2022", "Vistoria solicitada", 1, 2, "", 4),
        (1, "Análise", "MARÇO/2022", "Em análise", 1, 3, "", 7),
        (1, "Resultado", "", "", 0, 0, "", 0),
        (2, "Análise", "MARÇO/2022", "Em análise", 1, 3, "", 7),
    ], cols)
    current = spark.createDataFrame([
        (1, "Análise", "ABRIL/2022", "Em análise", 1, 9, "", 1),
        (2, "Análise", "MARÇO/2022", "Em análise", 1, 5, "", 7),
    ], cols)
    state = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "sinistro_id long, reset_ana int, reset_res int")
    got = sorted((r.sinistro_id, r.etapa, r.mes_ano, r.dia) for r in tl.carry_previous(previous, current, state).collect())
    assert got == [(1, "Análise", "ABRIL/2022", 9), (1, "Vistoria", "MARÇO/2022", 2), (2, "Análise", "MARÇO/2022", 5)]


def test_requirement_checklist_pass(spark):
    t0 = dt.datetime(2022, 1, 5)
    rows = [(1, "VIDA", "P", t0, D, None, None, None, None, None, None, None, True, None, False),
            (2, "VIDA", "P", t0, None, None, None, None, None, None, None, None, None, None, False)]
    state = _state(spark, rows).withColumn(
        "extra_checklist_complete", F.when(F.col("sinistro_id") == 1, F.lit(False)).otherwise(F.lit(True)))
    s = {r.sinistro_id: r for r in tl.fold_statuses(state).collect()}
    assert (s[1].st_docs, s[1].st_ana, s[1].reset_ana) == (1, 0, 3)
    assert (s[2].st_docs, s[2].st_ana) == (3, 0)


def _documents(spark, scope, milestones, payments):
    """Finished timelines as {claim: [(stage, status, [(month, [(name, text)])])]}."""
    scope = spark.createDataFrame(scope, "sinistro_id long, categoria string, nr_ptc_aviso string, dt_aviso_sinistro timestamp_ntz")
    names = ["reopened", "requested", "completed", "waived", "in_analysis", "denied", "first_paid", "last_paid", "closed"]
    milestones = spark.createDataFrame([(i, None, *[m.get(n) for n in names]) for i, m in milestones.items()],
                                       "sinistro_id long, categoria string, " + ", ".join(f"{n} date" for n in names))
    checklist = spark.createDataFrame([], "sinistro_id long, complete boolean")
    closed = spark.createDataFrame([], "sinistro_id long, quantidade long")
    payments = spark.createDataFrame(payments, "sinistro_id long, indice int, data_efetivacao date, valor_texto string")
    found = tl.claim_timeline(scope, milestones, checklist, closed, payments).collect()
    return {r.sinistro_id: [(e.nome, e.status, [(m.nome, [(d.nome, d.descricao) for d in m.detalhes]) for m in e.mesAno])
                            for e in r.etapas] for r in found}


def test_whole_documents(spark):
    """A denied life claim, a paid rural claim with two payments in a month, and a reopened one."""
    t0, day = dt.datetime(2022, 1, 5), lambda month, d: dt.date(2022, month, d)
    got = _documents(
        spark, [(1, "VIDA", "P1", t0), (2, "RURAL", " ", t0), (3, "VIDA", None, t0)],
        {1: {"in_analysis": day(2, 10), "denied": day(3, 1)},
         2: {"requested": day(1, 9), "waived": day(2, 2), "first_paid": day(4, 1), "last_paid": day(4, 3), "closed": day(4, 3)},
         3: {"reopened": day(5, 2)}},
        [(2, 1, day(4, 1), "R$10,00"), (2, 2, day(4, 3), "R$7,50")])
    waiting = "O processo está em análise e, em breve, você será notificado sobre a resposta."
    again = "O processo está em análise novamente e, em breve, você será notificado sobre a resposta."
    empty = [("", [("", "")])]
    number = lambda n: ("Número de sinistro", f"Foi gerado seu número de sinistro: {n}")
    assert got[1] == [
        ("Aviso registrado", 3, [("JANEIRO/2022", [number(1), ("Número de protocolo", "Foi gerado seu número de protocolo: P1"),
                                                   ("Aviso realizado", "")])]),
        ("Envio da documentação", 0, empty),
        ("Análise", 3, [("MARÇO/2022", [("Análise finalizada", "Concluímos a avaliação do seu aviso.")]),
                        ("FEVEREIRO/2022", [("Em análise", waiting)])]),
        ("Resultado", 3, [("MARÇO/2022", [("Processo indeferido", "Carta de indeferimento.")])])]
    assert got[2] == [
        ("Aviso registrado", 3, [("JANEIRO/2022", [number(2), ("Aviso realizado", "")])]),
        ("Envio da documentação", 0, empty),
        ("Vistoria", 3, [("FEVEREIRO/2022", [("Vistoria dispensada", "Com base em uma análise prévia sua vistoria foi dispensada.")]),
                         ("JANEIRO/2022", [("Vistoria solicitada", "")])]),
        ("Análise", 0, [("", [("Em análise", waiting)])]),
        ("Resultado", 4, [("ABRIL/2022", [("Pagamento efetuado", "Valor deferido R$7,50."), ("Aviso finalizado", ""),
                                          ("Pagamento efetuado", "Valor deferido R$10,00.")])])]
    assert got[3][2:] == [("Análise", 2, [("MAIO/2022", [("Em análise", again)])]), ("Resultado", 0, empty)]


def test_stage_rows_follow_the_home_timelines(spark, data_root):
    """Stages of a paid, a denied and a reopened home claim, from milestones made up for the test."""
    import datetime as dt

    from kestrel.plans import timeline as tl
    d, n = lambda day: dt.date(2022, 3, day), None
    notice = dt.datetime(2022, 3, 1, 9)
    scope = spark.createDataFrame([(i, "RESIDENCIAL", "p", notice) for i in (1, 2, 3)], "sinistro_id long, categoria string, nr_ptc_aviso string, dt_aviso_sinistro timestamp_ntz")
    dates = "reopened requested completed waived in_analysis denied first_paid last_paid".split()
    rows = [(1, "RESIDENCIAL", n, n, n, n, n, n, d(20), d(20), 1, d(20)), (2, "RESIDENCIAL", n, n, n, n, n, d(15), n, n, 0, n),
            (3, "RESIDENCIAL", d(9), n, n, n, n, n, n, n, 0, n)]
    milestones = spark.createDataFrame(rows, "sinistro_id long, categoria string, " + ", ".join(f"{c} date" for c in dates) + ", payments long, closed date")
    checklist = spark.createDataFrame([(1, False)], "sinistro_id long, complete boolean")
    closed = spark.createDataFrame([(1, 1)], "sinistro_id long, quantidade long")
    payments = spark.createDataFrame([(1, 1, d(20), "R$ 5,00")], "sinistro_id long, indice int, data_efetivacao date, valor_texto string")
    fulfilment = spark.createDataFrame([(2, "D", d(10))], "sinistro_id long, origem string, data_evento date")
    found = tl.stage_rows(tl.claim_timeline(scope, milestones, checklist, closed, payments, profile="B", fulfilment=fulfilment))
    status = {}
    for r in sorted(found.collect(), key=lambda r: (r.sinistro_id, r.numero)):
        status.setdefault(r.sinistro_id, []).append(r.status)
        assert r.etapa != "Pré-análise" or [tuple(x) for x in r.detalhes] == [("MARÇO/2022", 1, 1, "Pré-análise")]
    assert status == {1: [3, 3, 3, 0, 0, 4], 2: [3, 3, 0, 0, 3, 2], 3: [3, 3, 0, 0, 2, 0]}


def test_upserted_details_read_the_stored_claim_state(spark, data_root):
    """Inspections enter through the state alone, so a result that still reads them computes it again."""
    read = jobs.timeline_detail_upsert(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert any("/timeline_state-" in name for name in read)
    assert not any("claim_inspection.parquet" in name for name in read)


def test_details_of_a_run_read_the_stored_claim_state(spark, data_root):
    read = jobs.timeline_details_for(Tables(spark, os.path.join(data_root, "sf0.001"))).inputFiles()
    assert any("/timeline_state-" in name for name in read)
    assert not any("claim_inspection.parquet" in name for name in read)
