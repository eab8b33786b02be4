-- blocked_shift_rooms
WITH decoded_shifts AS (
    SELECT site_id, shift_seq, person, day_code,
           CASE day_code WHEN 'M' THEN 'Monday' WHEN 'Tu' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                         WHEN 'Th' THEN 'Thursday' WHEN 'F' THEN 'Friday' END AS day,
           COALESCE(
               CASE WHEN regexp_full_match(shift_start, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(shift_start, '%Y-%m-%d %H:%M') END,
               CASE WHEN regexp_full_match(shift_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shift_start, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(shift_start, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(shift_start, '%m/%d/%Y %H:%M') END) AS start_ts,
           COALESCE(
               CASE WHEN regexp_full_match(shift_end, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(shift_end, '%Y-%m-%d %H:%M') END,
               CASE WHEN regexp_full_match(shift_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shift_end, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(shift_end, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(shift_end, '%m/%d/%Y %H:%M') END) AS end_ts
    FROM shifts
),
clean_shifts AS (
    SELECT site_id, shift_seq, person, day, start_ts, end_ts,
           CAST(date_diff('microsecond', start_ts, end_ts) AS DOUBLE) / 60000000.0 AS usable_min,
           CAST(weekofyear(start_ts) AS INTEGER) AS iso_week
    FROM decoded_shifts
    WHERE day IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
      AND date_diff('microsecond', start_ts, end_ts) > 0
),
decoded_bookings AS (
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
SELECT s.site_id, s.shift_seq, b.room, COUNT(*) AS bookings
FROM clean_shifts s
JOIN clean_bookings b
  ON b.site_id = s.site_id AND b.day = s.day AND b.start_ts < s.end_ts AND b.end_ts > s.start_ts
GROUP BY s.site_id, s.shift_seq, b.room
