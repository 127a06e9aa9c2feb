-- Top 20 upcoming events per target by the tuned activity ridge refitted on all pairs.
WITH best AS (SELECT alpha FROM (/*include:ridge_grid_search*/) WHERE best),
wts AS (
    SELECT max(CASE WHEN feature = 'member_activity' THEN weight END) AS w1,
           max(CASE WHEN feature = 'event_activity' THEN weight END) AS w2
    FROM (/*include:ridge_fit*/) f WHERE f.alpha = (SELECT alpha FROM best)
),
typed AS (SELECT * FROM action_log WHERE action_type IS NOT NULL),
mu AS (SELECT user_id, ln(1 + count(*)) AS ma FROM typed GROUP BY user_id),
ev AS (SELECT event_id, ln(1 + count(*)) AS ea FROM typed GROUP BY event_id),
grid AS (/*include:candidate_grid*/),
scored AS (
    SELECT g.user_id, g.event_id, wts.w1 * coalesce(mu.ma, 0) + wts.w2 * coalesce(ev.ea, 0) AS score
    FROM grid g CROSS JOIN wts LEFT JOIN mu USING (user_id) LEFT JOIN ev USING (event_id)
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, event_id) AS rk FROM scored)
SELECT user_id, event_id, score, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 20
