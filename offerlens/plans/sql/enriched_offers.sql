-- Every offer with lead days, check-in weekday, discount amount and percent.
SELECT snapshot_id, snapshot_date, checkin_date, days, original_price, discount_price,
       discount_code, available_rooms, hotel_name, hotel_stars, loaded_at,
       CAST(abs(date_diff('day', CAST(snapshot_date AS DATE), checkin_date)) AS DOUBLE) AS day_diff,
       strftime(checkin_date, '%a') AS week_day,
       original_price - discount_price AS discount_diff,
       CASE WHEN original_price = 0 THEN NULL
            ELSE (original_price - discount_price) / original_price * 100 END AS discount_perc
FROM offer_snapshots
