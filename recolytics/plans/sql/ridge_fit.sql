-- Ridge weights without intercept for alphas 5..9, by the closed form of the 2 x 2 normal equations.
WITH r AS (/*include:activity_rows*/),
s AS (
    SELECT sum(member_activity * member_activity) AS a11, sum(member_activity * event_activity) AS a12,
           sum(event_activity * event_activity) AS a22, sum(member_activity * y) AS b1, sum(event_activity * y) AS b2
    FROM r
),
g AS (SELECT CAST(unnest([5, 6, 7, 8, 9]) AS DOUBLE) AS alpha),
w AS (
    SELECT alpha,
           ((a22 + alpha) * b1 - a12 * b2) / ((a11 + alpha) * (a22 + alpha) - a12 * a12) AS w1,
           ((a11 + alpha) * b2 - a12 * b1) / ((a11 + alpha) * (a22 + alpha) - a12 * a12) AS w2
    FROM s CROSS JOIN g
)
SELECT alpha, 'member_activity' AS feature, w1 AS weight FROM w
UNION ALL SELECT alpha, 'event_activity', w2 FROM w
