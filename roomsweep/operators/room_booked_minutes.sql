-- room_booked_minutes
WITH decoded_bookings AS (
    SELECT *, CASE WHEN regexp_full_match(start_time, '[0-9]{1,2}:[0-9]{2} [AaPp][Mm]')
                THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || upper(start_time), '%Y-%m-%d %I:%M %p') END AS start_ts, CASE WHEN regexp_full_match(end_time, '[0-9]{1,2}:[0-9]{2} [AaPp][Mm]')
                THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || upper(end_time), '%Y-%m-%d %I:%M %p') END AS end_ts
    FROM (
        SELECT site_id, booking_ref, exported_at, first_day, start_date, start_time, end_time, locations,
               CASE first_day WHEN 'Mon' THEN 'Monday' WHEN 'Tue' THEN 'Tuesday' WHEN 'Weds' THEN 'Wednesday'
                              WHEN 'Thu' THEN 'Thursday' WHEN 'Fri' THEN 'Friday' END AS day,
               CAST(COALESCE(
                   CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d') END,
                   CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(start_date, '%m/%d/%Y') END,
                   CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END
               ) AS DATE) AS date
        FROM bookings
        WHERE status = 'Confirmed'
    )
),
clean_bookings AS (
    SELECT site_id, booking_ref, exported_at, regexp_replace(token, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS room, day, start_ts, end_ts
    FROM (SELECT *, unnest(string_split(locations, ',')) AS token FROM decoded_bookings WHERE locations IS NOT NULL)
)
, valid AS (SELECT site_id, room, CAST(start_ts AS DATE) AS booking_date, booking_ref, start_ts, end_ts
            FROM clean_bookings WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts AND room <> ''),
marked AS (
    SELECT *, CASE WHEN MAX(end_ts) OVER (PARTITION BY site_id, room, booking_date ORDER BY start_ts, end_ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_ts
                   THEN 0 ELSE 1 END AS new_island
    FROM valid),
islands AS (
    SELECT *, SUM(new_island) OVER (PARTITION BY site_id, room, booking_date ORDER BY start_ts, end_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM marked),
spans AS (
    SELECT site_id, room, booking_date, island,
           CAST(date_diff('microsecond', MIN(start_ts), MAX(end_ts)) AS DOUBLE) / 60000000.0 AS m
    FROM islands GROUP BY ALL)
SELECT s.site_id, s.room, s.booking_date, s.booked_minutes, r.bookings
FROM (SELECT site_id, room, booking_date, SUM(m) AS booked_minutes FROM spans GROUP BY ALL) s
JOIN (SELECT site_id, room, booking_date, COUNT(DISTINCT booking_ref) AS bookings FROM valid GROUP BY ALL) r
USING (site_id, room, booking_date)
