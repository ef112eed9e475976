-- Per hotel and snapshot day: on-time offers with a valid code and their lowest price.
SELECT hotel_name, CAST(snapshot_date AS DATE) AS snapshot_day, count(*) AS offers,
       min(discount_price) AS lowest_price
FROM offer_snapshots
WHERE loaded_at < CAST(CAST(snapshot_date AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)
  AND hotel_name IS NOT NULL AND discount_code IN (1, 2, 3, 4)
GROUP BY 1, 2
