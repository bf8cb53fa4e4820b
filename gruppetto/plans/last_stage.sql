WITH scrapes AS (
    SELECT event_id, year AS event_year, stage_id, category, rank, rider_id,
           scraped_at AT TIME ZONE 'UTC' AS scraped_at,
           max(scraped_at) OVER (PARTITION BY event_id, year, stage_id, category) AS latest
    FROM stage_results
),
cur AS (
    SELECT DISTINCT event_id, event_year, stage_id, category, rank,
           CASE WHEN regexp_matches(regexp_replace(rank, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), '^[0-9]+(\.0)?$')
                THEN TRY_CAST(regexp_extract(regexp_replace(rank, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), '^([0-9]+)', 1) AS INTEGER) END AS rank_num,
           rider_id, scraped_at
    FROM scrapes
    WHERE scraped_at = latest AT TIME ZONE 'UTC'
      AND NOT coalesce(contains(lower(rank), 'relegated'), false)
),
numbered AS (SELECT * FROM race_stages WHERE stage IS NOT NULL),
last_cal AS (SELECT event_id, event_year, max(stage) AS last_stage, arg_max(stage_id, stage) AS last_stage_id
             FROM numbered GROUP BY ALL),
ridden AS (SELECT event_id, event_year, max(stage) AS last_ridden, arg_max(stage_id, stage) AS last_ridden_id
           FROM numbered WHERE stage_id IN (SELECT stage_id FROM cur) GROUP BY ALL)
SELECT l.event_id, l.event_year, l.last_stage_id, l.last_stage, r.last_ridden_id, r.last_ridden
FROM last_cal l LEFT JOIN ridden r ON r.event_id = l.event_id AND r.event_year = l.event_year
