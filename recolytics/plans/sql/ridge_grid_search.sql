-- Mean 3-fold cross-validated R² of each alpha over contiguous folds in (user_id, event_id) order.
WITH r AS (/*include:activity_rows*/),
numbered AS (SELECT *, row_number() OVER (ORDER BY user_id, event_id) AS pos, count(*) OVER () AS n FROM r),
sized AS (
    SELECT *, n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END AS f0, n // 3 + CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END AS f1
    FROM numbered
),
folded AS (SELECT *, CASE WHEN pos <= f0 THEN 0 WHEN pos <= f0 + f1 THEN 1 ELSE 2 END AS fold FROM sized),
fs AS (
    SELECT fold, count(*) AS n, sum(member_activity * member_activity) AS a11, sum(member_activity * event_activity) AS a12,
           sum(event_activity * event_activity) AS a22, sum(member_activity * y) AS b1, sum(event_activity * y) AS b2,
           sum(y) AS sy, sum(y * y) AS syy
    FROM folded GROUP BY fold
),
tot AS (SELECT sum(a11) AS a11, sum(a12) AS a12, sum(a22) AS a22, sum(b1) AS b1, sum(b2) AS b2 FROM fs),
g AS (SELECT CAST(unnest([5, 6, 7, 8, 9]) AS DOUBLE) AS alpha),
tr AS (
    SELECT g.alpha, fs.*, t.a11 - fs.a11 AS ta11, t.a12 - fs.a12 AS ta12, t.a22 - fs.a22 AS ta22,
           t.b1 - fs.b1 AS tb1, t.b2 - fs.b2 AS tb2
    FROM fs CROSS JOIN tot t CROSS JOIN g
),
w AS (
    SELECT *,
           ((ta22 + alpha) * tb1 - ta12 * tb2) / ((ta11 + alpha) * (ta22 + alpha) - ta12 * ta12) AS w1,
           ((ta11 + alpha) * tb2 - ta12 * tb1) / ((ta11 + alpha) * (ta22 + alpha) - ta12 * ta12) AS w2
    FROM tr
),
r2 AS (
    SELECT alpha, n,
           1 - (syy - 2 * (w1 * b1 + w2 * b2) + (w1 * w1 * a11 + 2 * w1 * w2 * a12 + w2 * w2 * a22))
               / (syy - sy * sy / n) AS r2
    FROM w
),
m AS (SELECT alpha, sum(r2 * n) / sum(n) AS mean_r2 FROM r2 GROUP BY alpha)
SELECT alpha, CAST(mean_r2 AS DOUBLE) AS mean_r2,
       row_number() OVER (ORDER BY mean_r2 DESC, alpha ASC) = 1 AS best
FROM m
