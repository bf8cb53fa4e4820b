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
SELECT c.event_id, c.event_year, c.stage_id, s.stage, c.category, c.rank, c.rank_num, c.rider_id, c.scraped_at,
       CAST(row_number() OVER (PARTITION BY c.event_id, c.event_year
            ORDER BY s.stage NULLS LAST,
                     CASE c.category WHEN 'stage' THEN 0 WHEN 'gc' THEN 1 WHEN 'points' THEN 2
                                     WHEN 'kom' THEN 3 WHEN 'youth' THEN 4 ELSE 5 END,
                     c.category, c.rank_num NULLS LAST, c.rider_id, c.rank, c.stage_id, c.scraped_at) AS INTEGER) AS position
FROM cur c LEFT JOIN race_stages s ON s.stage_id = c.stage_id
