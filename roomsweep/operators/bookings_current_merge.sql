-- bookings_current_merge
WITH versions AS (
    SELECT site_id, booking_ref, CAST(COUNT(DISTINCT exported_at) AS INTEGER) AS versions
    FROM bookings GROUP BY site_id, booking_ref
),
newest AS (
    SELECT site_id, booking_ref, status, first_day, start_date, start_time, end_time, locations, event_name,
           exported_at
    FROM bookings
    QUALIFY ROW_NUMBER() OVER (PARTITION BY site_id, booking_ref ORDER BY exported_at DESC) = 1
)
SELECT n.*, v.versions FROM newest n JOIN versions v USING (site_id, booking_ref)
