-- Lowest discount price per popular hotel, top date and code.
WITH top_h AS (
  SELECT hotel_name FROM (
    SELECT hotel_name, row_number() OVER (ORDER BY n DESC, hotel_name ASC NULLS LAST) AS rank
    FROM (SELECT hotel_name, count(hotel_name) AS n FROM offer_snapshots GROUP BY hotel_name))
  WHERE rank <= 150 AND hotel_name IS NOT NULL
), top_d AS (
  SELECT checkin_date FROM (
    SELECT checkin_date, row_number() OVER (ORDER BY n DESC, checkin_date ASC) AS rank
    FROM (SELECT checkin_date, count(*) AS n FROM offer_snapshots GROUP BY checkin_date))
  WHERE rank <= 40
), popular AS (
  SELECT * FROM offer_snapshots
  WHERE hotel_name IN (SELECT hotel_name FROM top_h)
    AND checkin_date IN (SELECT checkin_date FROM top_d)
)
SELECT hotel_name, checkin_date, discount_code, min(discount_price) AS min_price
FROM popular GROUP BY hotel_name, checkin_date, discount_code
