-- Equal-width histograms of member age, age per action, and actions by user id and by event id.
WITH mem AS (/*include:clean_member_profiles*/),
vals AS (
    SELECT 'member_age' AS histogram, 30 AS bins, CAST(age AS DOUBLE) AS x FROM member_profiles WHERE age IS NOT NULL
    UNION ALL SELECT 'action_age', 30, CAST(m.age AS DOUBLE) FROM action_log a LEFT JOIN mem m USING (user_id) WHERE m.age IS NOT NULL
    UNION ALL SELECT 'action_user_id', 1000, CAST(user_id AS DOUBLE) FROM action_log WHERE user_id IS NOT NULL
    UNION ALL SELECT 'action_event_id', 1000, CAST(event_id AS DOUBLE) FROM action_log WHERE event_id IS NOT NULL
),
b0 AS (SELECT histogram, any_value(bins) AS bins, min(x) AS lo0, max(x) AS hi0 FROM vals GROUP BY histogram),
b AS (
    SELECT histogram, bins,
           CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM b0
),
bw AS (SELECT *, (hi - lo) / bins AS w FROM b),
guess AS (
    SELECT v.histogram, v.x, bw.lo, bw.w, bw.bins,
           CAST(least(greatest(floor((v.x - bw.lo) / bw.w) + 1, 1), bw.bins) AS INTEGER) AS g
    FROM vals v JOIN bw USING (histogram)
),
counted AS (
    SELECT histogram,
           CASE WHEN g > 1 AND x < lo + (g - 1) * w THEN g - 1
                WHEN g < bins AND x >= lo + g * w THEN g + 1
                ELSE g END AS bin,
           count(*) AS c
    FROM guess GROUP BY 1, 2
),
allbins AS (SELECT bw.*, CAST(g.bin AS INTEGER) AS bin FROM bw, LATERAL (SELECT unnest(range(1, bw.bins + 1)) AS bin) g)
SELECT a.histogram, a.bin, a.lo + (a.bin - 1) * a.w AS lower, a.lo + a.bin * a.w AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM allbins a LEFT JOIN counted c ON c.histogram = a.histogram AND c.bin = a.bin
