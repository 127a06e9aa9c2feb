-- Number of observed ratings and their mean.
WITH r AS (/*include:observed_ratings*/)
SELECT count(rating) AS ratings, CAST(avg(rating) AS DOUBLE) AS global_mean FROM r
