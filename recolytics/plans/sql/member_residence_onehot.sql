-- Residence one-hot encoding in long form.
WITH mem AS (/*include:clean_member_profiles*/),
vocab AS (SELECT DISTINCT residence AS v FROM mem)
SELECT m.user_id, 'from ' || v.v AS feature, CAST(CASE WHEN m.residence = v.v THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM mem m CROSS JOIN vocab v
