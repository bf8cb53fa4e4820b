WITH pairs AS (
    SELECT DISTINCT event_id, year AS event_year, stage_id, category, scraped_at AT TIME ZONE 'UTC' AS scraped_at, rank, rider_id
    FROM stage_results
),
times AS (
    SELECT event_id, event_year, stage_id, category, scraped_at,
           dense_rank() OVER (PARTITION BY event_id, event_year, stage_id, category ORDER BY scraped_at DESC) AS k
    FROM (SELECT DISTINCT event_id, event_year, stage_id, category, scraped_at FROM pairs) t
),
latest AS (
    SELECT p.* FROM pairs p JOIN times t USING (event_id, event_year, stage_id, category, scraped_at) WHERE t.k = 1
),
previous AS (
    SELECT p.* FROM pairs p JOIN times t USING (event_id, event_year, stage_id, category, scraped_at) WHERE t.k = 2
),
groups AS (
    SELECT event_id, event_year, stage_id, category,
           max(scraped_at) FILTER (WHERE k = 1) AS latest_scraped_at,
           max(scraped_at) FILTER (WHERE k = 2) AS previous_scraped_at
    FROM times GROUP BY ALL
),
diff AS (
    SELECT DISTINCT event_id, event_year, stage_id, category FROM (
        (SELECT event_id, event_year, stage_id, category, rank, rider_id FROM latest
         EXCEPT SELECT event_id, event_year, stage_id, category, rank, rider_id FROM previous)
        UNION ALL
        (SELECT event_id, event_year, stage_id, category, rank, rider_id FROM previous
         EXCEPT SELECT event_id, event_year, stage_id, category, rank, rider_id FROM latest)
    ) d
)
SELECT g.event_id, g.event_year, g.stage_id, g.category, g.latest_scraped_at, g.previous_scraped_at,
       (SELECT count(*) FROM latest l WHERE l.event_id = g.event_id AND l.event_year = g.event_year
          AND l.stage_id = g.stage_id AND l.category = g.category) AS n_rows
FROM groups g
WHERE g.previous_scraped_at IS NULL
   OR EXISTS (SELECT 1 FROM diff d WHERE d.event_id = g.event_id AND d.event_year = g.event_year
              AND d.stage_id = g.stage_id AND d.category = g.category)
