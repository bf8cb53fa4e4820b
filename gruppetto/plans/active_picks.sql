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
on_cal AS (
    SELECT c.*, s.stage FROM cur c JOIN race_stages s ON s.stage_id = c.stage_id WHERE s.stage IS NOT NULL
),
last_ridden AS (SELECT event_id, event_year, max(stage) AS s FROM on_cal GROUP BY ALL),
active AS (
    SELECT DISTINCT o.event_id, o.event_year, o.rider_id
    FROM on_cal o JOIN last_ridden l ON l.event_id = o.event_id AND l.event_year = o.event_year AND o.stage = l.s
    WHERE o.category = 'gc' AND o.rank_num IS NOT NULL
    UNION
    SELECT DISTINCT event_id, year(event_date), rider_id FROM startlist_rows st
    WHERE NOT EXISTS (SELECT 1 FROM last_ridden l WHERE l.event_id = st.event_id AND l.event_year = year(st.event_date))
),
flagged AS (
    SELECT p.*, EXISTS (SELECT 1 FROM active a WHERE a.event_id = p.event_id AND a.event_year = p.event_year
                        AND a.rider_id = p.rider_id) AS active
    FROM picks p
)
SELECT id, event_id, event_year, tijdstip, voornaam, achternaam, email, pick_no, rider_id, rider_name, active FROM flagged
