-- Intercept and two weights minimizing sum (y - b - w.x)^2 + alpha |w|^2 over rows x = (u, v), solved on centred sums.
SELECT m.alpha,
       s.ybar - s.ubar * w.w1 - s.vbar * w.w2 AS intercept, w.w1, w.w2
FROM (
    SELECT avg(u) AS ubar, avg(v) AS vbar, avg(y) AS ybar,
           sum(u * u) - count(*) * avg(u) * avg(u) AS cuu,
           sum(u * v) - count(*) * avg(u) * avg(v) AS cuv,
           sum(v * v) - count(*) * avg(v) * avg(v) AS cvv,
           sum(u * y) - count(*) * avg(u) * avg(y) AS cuy,
           sum(v * y) - count(*) * avg(v) * avg(y) AS cvy
    FROM rows_uv
) s
CROSS JOIN alpha_value m
CROSS JOIN LATERAL (
    SELECT ((s.cvv + m.alpha) * s.cuy - s.cuv * s.cvy) / ((s.cuu + m.alpha) * (s.cvv + m.alpha) - s.cuv * s.cuv) AS w1,
           ((s.cuu + m.alpha) * s.cvy - s.cuv * s.cuy) / ((s.cuu + m.alpha) * (s.cvv + m.alpha) - s.cuv * s.cuv) AS w2
) w
