-- Average discount amount and percent per lead time and code.
SELECT CAST(abs(date_diff('day', CAST(snapshot_date AS DATE), checkin_date)) AS DOUBLE) AS day_diff,
       discount_code, count(*) AS offers,
       avg(original_price - discount_price) AS avg_discount_diff,
       avg(CASE WHEN original_price = 0 THEN NULL
                ELSE (original_price - discount_price) / original_price * 100 END) AS avg_discount_perc
FROM offer_snapshots GROUP BY 1, 2
