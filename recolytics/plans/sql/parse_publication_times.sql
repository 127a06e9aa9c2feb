-- Raw announcement text of each event and its parsed zone-less timestamp.
SELECT event_id,
       first_published_at AS raw_text,
       CASE
           WHEN regexp_full_match(first_published_at, '(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})') THEN
               TRY(make_timestamp(
                   CAST(regexp_extract(first_published_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$', 1) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$', 2) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$', 3) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$', 4) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$', 5) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$', 6) AS DOUBLE)))
           WHEN regexp_full_match(first_published_at, '(\d{4})/(\d{1,2})/(\d{1,2})') THEN
               TRY(make_timestamp(
                   CAST(regexp_extract(first_published_at, '^(\d{4})/(\d{1,2})/(\d{1,2})$', 1) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})/(\d{1,2})/(\d{1,2})$', 2) AS BIGINT),
                   CAST(regexp_extract(first_published_at, '^(\d{4})/(\d{1,2})/(\d{1,2})$', 3) AS BIGINT),
                   0, 0, 0))
       END AS first_published_at
FROM event_catalog
