-- Features of the normalized ridge model ranked by signed and by absolute weight.
WITH w AS (SELECT term AS feature, weight FROM (/*include:normalized_ridge_model*/) WHERE term <> 'intercept')
SELECT feature, weight, abs(weight) AS abs_weight,
       CAST(row_number() OVER (ORDER BY weight DESC, feature) AS INTEGER) AS rank_signed,
       CAST(row_number() OVER (ORDER BY abs(weight) DESC, feature) AS INTEGER) AS rank_abs
FROM w
