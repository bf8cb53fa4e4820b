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
last_nr AS (
    SELECT event_id, event_year, max(stage) AS last_stage FROM race_stages GROUP BY event_id, event_year
),
rules AS (SELECT DISTINCT phase, category, rank, points FROM point_rules),
phased AS (
    SELECT c.event_id, c.event_year, c.stage_id, c.category, c.rider_id, c.rank_num,
           CASE
             WHEN c.category = 'stage' AND s.stage IS NOT NULL
               THEN CASE WHEN coalesce(contains(s.stage_name, '(TTT)'), false) THEN 'ttt' ELSE 'stage' END
             WHEN c.category IN ('gc', 'points', 'kom', 'youth') AND s.stage < l.last_stage THEN 'daily'
             WHEN c.category IN ('gc', 'points', 'kom', 'youth') AND s.stage = l.last_stage THEN 'final'
             
           END AS phase
    FROM cur c
    LEFT JOIN race_stages s ON s.stage_id = c.stage_id
    LEFT JOIN last_nr l ON l.event_id = c.event_id AND l.event_year = c.event_year
    WHERE c.rank_num IS NOT NULL
),
ledger AS (
    SELECT p.event_id, p.event_year,
           CASE WHEN p.phase = 'final' THEN 'final' ELSE p.stage_id END AS stage_id,
           p.phase, p.category, p.rider_id, p.rank_num,
           CAST(coalesce(r.points, 0) AS BIGINT) AS points
    FROM phased p
    LEFT JOIN rules r ON r.phase = p.phase AND r.category = p.category AND r.rank = p.rank_num
    WHERE p.phase IS NOT NULL
      AND p.rank_num >= 0
      AND p.rank_num <= CASE WHEN p.phase IN ('stage', 'ttt') THEN 10
                             WHEN p.phase = 'daily' THEN 3
                             WHEN p.category = 'gc' THEN 20 ELSE 5 END
)
SELECT event_id, event_year, stage_id, rider_id, rank_num, points, category FROM ledger WHERE phase = 'daily'
