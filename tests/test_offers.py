"""Offer catalogue on made-up rows (the test tables carry no offer model)."""

from kestrel.plans.offers import offer_catalogue_documents


def test_offer_documents(spark):
    mk = spark.createDataFrame
    offer_plan = mk([(1, "Plano Essencial"), (2, "Total Casa"), (3, None)], "id_oferta_plano long, nm_plano string")
    plan_package = mk([(1, 10), (2, 20), (2, 21)], "id_oferta_plano long, id_oferta_pacote_assistencia long")
    offer_package = mk([(10, 100), (20, 200), (21, 201)], "id_oferta_pacote_assistencia long, id_chassi_pacote_assistencia long")
    template = mk([(100, 1000), (200, 2000), (201, 2001)], "id_chassi_pacote_assistencia long, id_pacote_assistencia long")
    package = mk([(1000, 3), (2000, 5), (2001, None)], "id_pacote_assistencia long, qt_limite_acionamento int")
    package_service = mk([(1000, 7), (2000, 8), (2001, 99)], "id_pacote_assistencia long, id_assistencia long")
    service = mk([(7, "Chaveiro", "abre portas", 150.5), (8, "Guincho", None, None)],
                 "id_assistencia long, nm_assistencia string, tx_descricao string, vl_assistencia double")
    order = mk([(7, 2, "S", "cópia de chave"), (7, 2, "S", "fechadura")],
               "id_servico long, id_ordem int, emergencial string, itens_nao_inclusos string")
    docs = {r.planoId: r for r in offer_catalogue_documents(offer_plan, plan_package, offer_package, template, package,
                                                            package_service, service, order).collect()}
    assert sorted(docs) == [100001, 100002, 100003]
    p1, p2, p3 = docs[100001], docs[100002], docs[100003]
    assert (p1.numeroContrato, p2.numeroContrato, p3.numeroContrato) == (548441, 551137, 551139)
    assert (p1.planoReferencia, p2.planoReferencia, p3.planoReferencia) == (False, True, False)
    s1 = p1.servicos[0]
    assert (s1.servicoId, s1.franquiaQuantidade, s1.prioritario, s1.ordem, s1.tipoFranquiaServico) == (100007, 3, True, 2, "M")
    assert sorted(s1.itensNaoInclusos) == ["cópia de chave", "fechadura"] and s1.questionario == []
    assert sorted(s.servicoId for s in p2.servicos) == [0, 100008]
    assert [s.servicoId for s in p3.servicos] == [0]
