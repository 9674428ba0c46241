SELECT l.*, count(s.score) AS quantidade, l.score_ordem > 2 AS qualified
FROM (VALUES
    ('Hot Lead', 4, 81, 100), ('Quente', 3, 61, 80), ('Morno', 2, 31, 60), ('Frio', 1, 0, 30)
) AS l(score_label, score_ordem, min_score, max_score)
LEFT JOIN {{score_companies}} s ON s.score_label = l.score_label
GROUP BY ALL
