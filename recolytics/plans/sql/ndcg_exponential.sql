-- NDCG@20 with gain 2^label - 1 and discount log2(rank + 1) of the popularity ranking.
WITH l AS (/*include:popularity_list*/),
m AS (SELECT label, row_number() OVER (ORDER BY score DESC, user_id, event_id) AS rk FROM l),
i AS (SELECT label, row_number() OVER (ORDER BY label DESC) AS rk FROM l),
dm AS (SELECT coalesce(sum((pow(2.0, label) - 1) / log2(rk + 1)), 0) AS d FROM m WHERE rk <= 20),
di AS (SELECT coalesce(sum((pow(2.0, label) - 1) / log2(rk + 1)), 0) AS d FROM i WHERE rk <= 20)
SELECT CAST(CASE WHEN di.d <> 0 THEN dm.d / di.d END AS DOUBLE) AS ndcg FROM dm CROSS JOIN di
