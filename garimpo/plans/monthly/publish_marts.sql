SELECT cnpj_basico, municipio_nome, segmento, score, score_label, score_ordem, faixa_score,
       setor_nome, porte_empresa, qtd_socios, capital_social, anos_operacao
FROM {{score_companies}}
