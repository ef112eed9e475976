-- Per hotel, how often each code is the best one.
WITH e AS (
  SELECT snapshot_date, checkin_date, hotel_name, discount_code,
         original_price - discount_price AS discount_diff
  FROM offer_snapshots
), best AS (
  SELECT hotel_name,
         CASE WHEN discount_diff IS NULL THEN NULL ELSE discount_code END AS discount_code
  FROM (SELECT *, row_number() OVER (
          PARTITION BY snapshot_date, checkin_date, hotel_name
          ORDER BY discount_diff DESC NULLS LAST, discount_code ASC NULLS LAST) AS rn FROM e)
  WHERE rn = 1
)
SELECT hotel_name, discount_code, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY hotel_name) AS share
FROM best WHERE hotel_name IS NOT NULL AND discount_code IS NOT NULL
GROUP BY hotel_name, discount_code
