-- The section and both sector labels of each two-digit division.
SELECT lpad(CAST(division AS VARCHAR), 2, '0') AS division,
       secao_cnae,
       secao_nome,
       CASE WHEN secao_cnae = 'M' THEN 'Atividades Profissionais e Técnicas'
            WHEN secao_cnae IN ('C', 'F', 'G', 'H', 'I', 'J', 'K', 'N', 'Q') THEN secao_nome
            ELSE 'Outros' END AS setor_nome
FROM (VALUES
    ('A', 1, 3, 'Agricultura e Pecuária'),
    ('B', 5, 9, 'Indústria Extrativa'),
    ('C', 10, 33, 'Indústria de Transformação'),
    ('D', 35, 35, 'Eletricidade e Gás'),
    ('E', 36, 39, 'Água e Saneamento'),
    ('F', 41, 43, 'Construção'),
    ('G', 45, 47, 'Comércio'),
    ('H', 49, 53, 'Transporte e Armazenagem'),
    ('I', 55, 56, 'Alojamento e Alimentação'),
    ('J', 58, 63, 'Informação e Comunicação'),
    ('K', 64, 66, 'Atividades Financeiras'),
    ('L', 68, 68, 'Atividades Imobiliárias'),
    ('M', 69, 75, 'Atividades Profissionais'),
    ('N', 77, 82, 'Serviços Administrativos'),
    ('O', 84, 84, 'Administração Pública'),
    ('P', 85, 85, 'Educação'),
    ('Q', 86, 88, 'Saúde e Serviços Sociais'),
    ('R', 90, 93, 'Artes e Cultura'),
    ('S', 94, 96, 'Outros Serviços'),
    ('T', 97, 97, 'Outros'),
    ('U', 99, 99, 'Outros')
) AS sections(secao_cnae, lowest, highest, secao_nome)
JOIN range(100) AS divisions(division) ON division BETWEEN lowest AND highest
