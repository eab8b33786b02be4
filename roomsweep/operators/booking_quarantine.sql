-- booking_quarantine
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
)
SELECT site_id, booking_ref, exported_at, 'bad_day' AS reason, first_day AS raw_value FROM decoded_bookings WHERE day IS NULL
UNION ALL
SELECT site_id, booking_ref, exported_at, 'bad_date', start_date FROM decoded_bookings WHERE date IS NULL
UNION ALL
SELECT site_id, booking_ref, exported_at, 'bad_start', start_time FROM decoded_bookings WHERE date IS NOT NULL AND start_ts IS NULL
UNION ALL
SELECT site_id, booking_ref, exported_at, 'bad_end', end_time FROM decoded_bookings WHERE date IS NOT NULL AND end_ts IS NULL
UNION ALL
SELECT site_id, booking_ref, exported_at, 'no_locations', locations FROM decoded_bookings
WHERE locations IS NULL
   OR list_bool_and(list_transform(string_split(locations, ','), lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = ''))
