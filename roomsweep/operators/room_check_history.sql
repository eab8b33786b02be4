-- Last check of each listed room in past rosters, the most overdue first.
WITH names AS (
  SELECT site_id, regexp_replace(room_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS room,
         coalesce(CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(p AS DOUBLE)) AS INTEGER) END, 5) AS priority
  FROM (SELECT *, regexp_replace(priority, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS p FROM rooms)
), listed AS (
  SELECT site_id, room, min(priority) AS priority FROM names WHERE room <> '' GROUP BY ALL
), checks AS (
  SELECT site_id, regexp_replace(room, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS room,
         week_start + CAST(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday'], split_part(day, ' ', 1)) - 1
           + CASE WHEN day LIKE '%2' THEN 7 ELSE 0 END AS INTEGER) AS date
  FROM past_rosters WHERE regexp_full_match(day, '(Monday|Tuesday|Wednesday|Thursday|Friday)( [12])?')
), seen AS (
  SELECT site_id, room, max(date) AS last_checked, count(DISTINCT date) AS checks FROM checks GROUP BY ALL
)
SELECT site_id, room, priority, last_checked, coalesce(checks, 0) AS checks,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY last_checked NULLS FIRST, priority, room) AS INTEGER) AS due_rank
FROM listed LEFT JOIN seen USING (site_id, room)
