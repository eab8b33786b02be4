-- shift_quarantine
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
)
SELECT site_id, shift_seq, person, day_code, reason, usable_min
FROM (
    SELECT *,
           CAST(date_diff('microsecond', start_ts, end_ts) AS DOUBLE) / 60000000.0 AS usable_min,
           CASE WHEN day IS NULL THEN 'bad_day' WHEN start_ts IS NULL THEN 'bad_start'
                WHEN end_ts IS NULL THEN 'bad_end'
                WHEN date_diff('microsecond', start_ts, end_ts) <= 0 THEN 'no_time' END AS reason
    FROM decoded_shifts
)
WHERE reason IS NOT NULL
