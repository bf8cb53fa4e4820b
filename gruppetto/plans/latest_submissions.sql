WITH entries AS (SELECT DISTINCT * FROM team_entries),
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
)
SELECT id, event_id, event_year, tijdstip, voornaam, achternaam, email, rider_ids, rider_names FROM latest
