"""Display texts of claim timelines. Stored timelines are matched by stage and detail name,
so a changed name makes a second entry of an event that is already stored."""

NOTICE = "Aviso registrado"
PRE_ANALYSIS = "Pré-análise"
DOCUMENTS = "Envio da documentação"
INSPECTION = "Vistoria"
ANALYSIS = "Análise"
RESULT = "Resultado"

#: Descriptions of the stages that have one.
STAGE_DESCRIPTIONS = {DOCUMENTS: "Confira a documentação necessária para iniciarmos a análise do seu processo."}

#: Name and description of each detail; a number or an amount follows where the text ends in a blank.
DETAILS = {
    "notice": ("Aviso realizado", ""),
    "protocol": ("Número de protocolo", "Foi gerado seu número de protocolo: "),
    "claim": ("Número de sinistro", "Foi gerado seu número de sinistro: "),
    "pre_analysis": ("Pré-análise", "Sua solicitação está em análise e em breve retornaremos."),
    "reopened": ("Em análise", "O processo está em análise novamente e, em breve, você será notificado sobre a resposta."),
    "in_analysis": ("Em análise", "O processo está em análise e, em breve, você será notificado sobre a resposta."),
    "inspection_requested": ("Vistoria solicitada", ""),
    "inspection_completed": ("Vistoria concluída", ""),
    "inspection_waived": ("Vistoria dispensada", "Com base em uma análise prévia sua vistoria foi dispensada."),
    "analysis_finished": ("Análise finalizada", "Concluímos a avaliação do seu aviso."),
    "denied": ("Processo indeferido", "Carta de indeferimento."),
    "paid": ("Pagamento efetuado", "Valor deferido "),
    "closed": ("Aviso finalizado", ""),
}
