-- Each member's cleaned residence and its region; unlisted residences fall in 九州.
WITH mem AS (/*include:clean_member_profiles*/)
SELECT m.user_id, m.residence, coalesce(r.region, '九州') AS region
FROM mem m LEFT JOIN prefecture_regions r ON r.prefecture = m.residence
