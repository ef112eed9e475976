-- Rows that landed at or after midnight three days after their snapshot day.
SELECT snapshot_id, snapshot_date, CAST(snapshot_date AS DATE) AS snapshot_day, checkin_date,
       hotel_name, discount_code, discount_price, loaded_at,
       date_diff('microsecond', snapshot_date, loaded_at) / 3.6e9 AS delay_hours
FROM offer_snapshots
WHERE loaded_at >= CAST(CAST(snapshot_date AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)
