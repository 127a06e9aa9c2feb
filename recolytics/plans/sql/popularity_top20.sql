-- Top 20 upcoming events per target by own past weight, then overall weight, then id.
WITH grid AS (/*include:candidate_grid*/),
pw AS (SELECT user_id, event_id, sum(action_type) AS s FROM action_log GROUP BY user_id, event_id),
ew AS (SELECT event_id, sum(action_type) AS s FROM action_log GROUP BY event_id),
scored AS (
    SELECT g.user_id, g.event_id,
           CAST(coalesce(pw.s, 0) AS BIGINT) AS pair_weight, CAST(coalesce(ew.s, 0) AS BIGINT) AS event_weight
    FROM grid g
    LEFT JOIN pw ON pw.user_id = g.user_id AND pw.event_id = g.event_id
    LEFT JOIN ew ON ew.event_id = g.event_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pair_weight DESC, event_weight DESC, event_id) AS rk FROM scored)
SELECT user_id, event_id, CAST(rk AS INTEGER) AS rank, pair_weight, event_weight FROM r WHERE rk <= 20
