-- busiest_rooms_top10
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
SELECT site_id, CAST(rank AS INTEGER) AS rank, room, booking_rows
FROM (SELECT site_id, room, booking_rows,
             ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY booking_rows DESC, room) AS rank
      FROM (SELECT site_id, room, COUNT(*) AS booking_rows FROM clean_bookings WHERE room <> '' GROUP BY ALL))
WHERE rank <= 10
