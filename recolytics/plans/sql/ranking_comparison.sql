-- Ranks 1..20: the ideal label, and the label and score the popularity ranking put there.
WITH l AS (/*include:popularity_list*/),
m AS (SELECT label, score, row_number() OVER (ORDER BY score DESC, user_id, event_id) AS rk FROM l),
i AS (SELECT label, row_number() OVER (ORDER BY label DESC) AS rk FROM l)
SELECT CAST(m.rk AS INTEGER) AS rank, i.label AS ideal_label, m.label AS model_label, m.score AS model_score
FROM m JOIN i USING (rk) WHERE rk <= 20
