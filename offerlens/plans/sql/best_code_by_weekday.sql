-- Winning code counts per check-in weekday, with their share of the weekday.
WITH e AS (
  SELECT snapshot_date, checkin_date, hotel_name, discount_code,
         original_price - discount_price AS discount_diff
  FROM offer_snapshots
), best AS (
  SELECT strftime(checkin_date, '%a') AS week_day,
         CASE WHEN discount_diff IS NULL THEN NULL ELSE discount_code END AS discount_code
  FROM (SELECT *, row_number() OVER (
          PARTITION BY snapshot_date, checkin_date, hotel_name
          ORDER BY discount_diff DESC NULLS LAST, discount_code ASC NULLS LAST) AS rn FROM e)
  WHERE rn = 1
)
SELECT week_day, discount_code, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY week_day) AS share
FROM best GROUP BY week_day, discount_code
