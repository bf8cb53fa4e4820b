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
)
SELECT event_id, event_year, stage_id, category, rank, rank_num, rider_id
FROM cur
WHERE stage_id IN (SELECT stage_id FROM race_stages WHERE date IS NOT NULL AND date <= DATE '2026-08-20')
