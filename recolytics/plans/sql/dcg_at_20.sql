-- Linear and exponential DCG@20 of the validation pairs ranked by past event popularity.
WITH l AS (/*include:popularity_list*/),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, user_id, event_id) AS rk FROM l)
SELECT CAST(coalesce(sum(label / greatest(1.0, log2(rk))), 0) AS DOUBLE) AS dcg_linear,
       CAST(coalesce(sum((pow(2.0, label) - 1) / log2(rk + 1)), 0) AS DOUBLE) AS dcg_exponential
FROM r WHERE rk <= 20
