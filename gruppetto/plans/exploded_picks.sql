WITH entries AS (SELECT DISTINCT * FROM team_entries WHERE len(rider_ids) = len(rider_names))
SELECT e.id, e.event_id, e.event_year, e.tijdstip, e.voornaam, e.achternaam, e.email,
       CAST(p.i AS INTEGER) AS pick_no, e.rider_ids[p.i] AS rider_id, e.rider_names[p.i] AS rider_name
FROM entries e,
     LATERAL (SELECT unnest(CASE WHEN len(e.rider_ids) = 0 THEN [1]
                                 ELSE range(1, len(e.rider_ids) + 1) END) AS i) p
