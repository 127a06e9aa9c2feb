-- Exponential NDCG@20 of each target member's validation events ranked by popularity.
WITH l AS (/*include:popularity_list*/),
m AS (SELECT user_id, label, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, event_id) AS rk FROM l),
i AS (SELECT user_id, label, row_number() OVER (PARTITION BY user_id ORDER BY label DESC) AS rk FROM l),
dm AS (SELECT user_id, coalesce(sum((pow(2.0, label) - 1) / log2(rk + 1)), 0) AS d FROM m WHERE rk <= 20 GROUP BY user_id),
di AS (SELECT user_id, coalesce(sum((pow(2.0, label) - 1) / log2(rk + 1)), 0) AS d FROM i WHERE rk <= 20 GROUP BY user_id)
SELECT t.user_id, CAST(CASE WHEN di.d <> 0 THEN dm.d / di.d END AS DOUBLE) AS ndcg
FROM (SELECT DISTINCT user_id FROM target_members) t LEFT JOIN dm USING (user_id) LEFT JOIN di USING (user_id)
