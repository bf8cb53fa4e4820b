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
),
calendar AS (
    SELECT event_id, event_year, stage_id, stage FROM race_stages
    UNION ALL
    SELECT l.event_id, l.event_year, 'final', CAST(l.last_stage + 1 AS INTEGER)
    FROM last_nr l
    WHERE EXISTS (SELECT 1 FROM ledger f WHERE f.phase = 'final'
                  AND f.event_id = l.event_id AND f.event_year = l.event_year)
),
entries AS (SELECT DISTINCT * FROM team_entries),
usable AS (
    SELECT id, regexp_replace(event_id, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS event_id, event_year,
           CASE WHEN regexp_matches(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$') THEN CASE WHEN regexp_matches(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS TIMESTAMP) END END AS tijdstip,
           regexp_replace(voornaam, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS voornaam, regexp_replace(achternaam, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS achternaam, regexp_replace(email, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS email,
           list_transform(rider_ids, lambda x: regexp_replace(x, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g')) AS rider_ids,
           list_transform(rider_names, lambda x: regexp_replace(x, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g')) AS rider_names
    FROM entries
    WHERE len(rider_ids) = len(rider_names)
),
keyed AS (
    SELECT * FROM usable
    WHERE event_id IS NOT NULL AND event_year IS NOT NULL AND tijdstip IS NOT NULL
      AND voornaam IS NOT NULL AND achternaam IS NOT NULL AND email IS NOT NULL
),
latest AS (
    SELECT DISTINCT id, event_id, event_year, tijdstip, voornaam, achternaam, email, rider_ids, rider_names
    FROM (SELECT *, max(tijdstip) OVER (PARTITION BY event_id, event_year, voornaam, achternaam, email) AS mx
          FROM keyed) k
    WHERE tijdstip = mx
),
picks AS (
    SELECT l.id, l.event_id, l.event_year, l.tijdstip, l.voornaam, l.achternaam, l.email,
           CAST(p.i AS INTEGER) AS pick_no, l.rider_ids[p.i] AS rider_id, l.rider_names[p.i] AS rider_name
    FROM latest l,
         LATERAL (SELECT unnest(CASE WHEN len(l.rider_ids) = 0 THEN [1]
                                     ELSE range(1, len(l.rider_ids) + 1) END) AS i) p
    WHERE NOT contains(lower(l.achternaam), 'test')
),
credits AS (
    SELECT p.id, p.event_id, p.event_year, p.voornaam, p.achternaam, l.stage_id, l.points
    FROM picks p JOIN ledger l ON l.event_id = p.event_id AND l.event_year = p.event_year AND l.rider_id = p.rider_id
),
totals AS (
    SELECT c.event_id, c.event_year, c.stage_id, k.stage, c.id, c.voornaam, c.achternaam,
           CAST(sum(c.points) AS BIGINT) AS stage_points
    FROM credits c JOIN calendar k ON k.event_id = c.event_id AND k.event_year = c.event_year AND k.stage_id = c.stage_id
    WHERE k.stage IS NOT NULL
    GROUP BY ALL
),
ridden AS (
    SELECT DISTINCT k.event_id, k.event_year, k.stage_id, k.stage
    FROM calendar k JOIN credits c ON c.event_id = k.event_id AND c.event_year = k.event_year AND c.stage_id = k.stage_id
    WHERE k.stage IS NOT NULL
),
board AS (
    SELECT g.event_id, g.event_year, g.stage_id, g.stage, g.id, g.voornaam, g.achternaam,
           g.stage_points,
           CAST(sum(g.stage_points) OVER (PARTITION BY g.event_id, g.event_year, g.id ORDER BY g.stage
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_points
    FROM (
        SELECT r.event_id, r.event_year, r.stage_id, r.stage, e.id, e.voornaam, e.achternaam,
               CAST(coalesce(t.stage_points, 0) AS BIGINT) AS stage_points
        FROM (SELECT DISTINCT event_id, event_year, id, voornaam, achternaam FROM picks) e
        JOIN ridden r ON r.event_id = e.event_id AND r.event_year = e.event_year
        LEFT JOIN totals t ON t.event_id = r.event_id AND t.event_year = r.event_year
                          AND t.stage_id = r.stage_id AND t.id = e.id
    ) g
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_id, event_year, stage_id
                                      ORDER BY cumulative_points DESC, id) AS INTEGER) AS rank
    FROM board
)
SELECT event_id, event_year, stage_id, stage, id, voornaam, achternaam, stage_points, cumulative_points, rank
FROM ranked
