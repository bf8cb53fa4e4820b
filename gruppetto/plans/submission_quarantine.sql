WITH entries AS (SELECT DISTINCT * FROM team_entries)
SELECT DISTINCT id, 'array_length' AS reason FROM entries WHERE len(rider_ids) <> len(rider_names)
UNION
SELECT DISTINCT id, 'null_key' FROM entries
WHERE coalesce(length(regexp_replace(event_id, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g')) = 0, true) OR event_year IS NULL
   OR coalesce(length(regexp_replace(voornaam, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g')) = 0, true) OR coalesce(length(regexp_replace(achternaam, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g')) = 0, true)
   OR coalesce(length(regexp_replace(email, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g')) = 0, true)
UNION
SELECT DISTINCT id, 'bad_time' FROM entries
WHERE tijdstip IS NULL OR NOT regexp_matches(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
   OR (CASE WHEN regexp_matches(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g'), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(tijdstip, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{85}]+$', '', 'g') AS TIMESTAMP) END) IS NULL
