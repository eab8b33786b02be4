-- opening_best_zone
WITH clean_rooms AS (
    SELECT site_id, room_seq, room,
           NULLIF(regexp_extract(room, '^([A-Z]+)', 1), '') AS building,
           CASE WHEN zone IS NULL THEN 'nan' ELSE regexp_replace(zone, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS zone,
           COALESCE(CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN TRY_CAST(trunc(CAST(p AS DOUBLE)) AS INTEGER) END, 5) AS priority,
           room_type
    FROM (SELECT *, regexp_replace(room_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS room, regexp_replace(priority, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS p FROM rooms)
    WHERE room IS NOT NULL AND room <> ''
)
SELECT site_id, zone, score FROM (
    SELECT site_id, zone, score, ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY score DESC, zone) AS r
    FROM (SELECT site_id, zone, COUNT(*) FILTER (WHERE priority <= 2) AS score FROM clean_rooms GROUP BY ALL))
WHERE r = 1
