-- The scaled hotel x key matrix in long form, -1 for missing cells.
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
), codes AS (
  SELECT DISTINCT discount_code FROM offer_snapshots WHERE discount_code IN (1, 2, 3, 4)
), grid AS (
  SELECT d.checkin_date, c.discount_code,
         strftime(d.checkin_date, '%Y-%m-%d') || '_' || CAST(c.discount_code AS VARCHAR) AS date_code
  FROM top_d d CROSS JOIN codes c
), mins AS (
  SELECT hotel_name, checkin_date, discount_code, min(discount_price) AS min_price
  FROM popular GROUP BY hotel_name, checkin_date, discount_code
), cells AS (
  SELECT m.hotel_name, g.date_code, CAST(trunc(m.min_price) AS DOUBLE) AS discount_price
  FROM mins m JOIN grid g ON m.checkin_date = g.checkin_date AND m.discount_code = g.discount_code
), rng AS (SELECT min(discount_price) AS lo, max(discount_price) AS hi FROM cells),
scaled AS (
  SELECT hotel_name, date_code,
         CASE WHEN hi = lo THEN NULL ELSE (discount_price - lo) / (hi - lo) * 100 END AS price_score
  FROM cells, rng
)
SELECT h.hotel_name, k.date_code, coalesce(s.price_score, -1.0) AS price_score
FROM (SELECT DISTINCT hotel_name FROM cells) h
CROSS JOIN (SELECT DISTINCT date_code FROM cells) k
LEFT JOIN scaled s ON s.hotel_name = h.hotel_name AND s.date_code = k.date_code
