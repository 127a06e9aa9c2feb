-- The four raw age-limit columns as one row per event and limit.
SELECT event_id, 'female_age_lower' AS limit_name, female_age_lower AS value FROM event_catalog
UNION ALL SELECT event_id, 'female_age_upper', female_age_upper FROM event_catalog
UNION ALL SELECT event_id, 'male_age_lower', male_age_lower FROM event_catalog
UNION ALL SELECT event_id, 'male_age_upper', male_age_upper FROM event_catalog
