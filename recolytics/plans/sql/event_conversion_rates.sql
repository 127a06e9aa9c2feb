-- Per catalogue event: distinct viewers, bookmarkers and applicants, and the shares of viewers who go on.
WITH m AS (
    SELECT event_id, user_id,
           bool_or(action_type = 1) AS viewed, bool_or(action_type = 2) AS bookmarked, bool_or(action_type = 3) AS applied
    FROM action_log WHERE event_id IS NOT NULL GROUP BY event_id, user_id
),
c AS (
    SELECT event_id,
           count(*) FILTER (WHERE viewed) AS viewers,
           count(*) FILTER (WHERE bookmarked) AS bookmarkers,
           count(*) FILTER (WHERE applied) AS applicants,
           count(*) FILTER (WHERE viewed AND bookmarked) AS then_bookmarked,
           count(*) FILTER (WHERE viewed AND applied) AS then_applied
    FROM m GROUP BY event_id
)
SELECT e.event_id,
       coalesce(c.viewers, 0) AS viewers, coalesce(c.bookmarkers, 0) AS bookmarkers, coalesce(c.applicants, 0) AS applicants,
       CASE WHEN c.viewers > 0 THEN c.then_bookmarked / c.viewers END AS bookmark_rate,
       CASE WHEN c.viewers > 0 THEN c.then_applied / c.viewers END AS apply_rate
FROM event_catalog e LEFT JOIN c USING (event_id)
