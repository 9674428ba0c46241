-- Every extracted row is active, so the prepared rows are the scored ones.
SELECT * EXCLUDE (score, score_label, score_ordem, faixa_score) FROM {{score_companies}}
