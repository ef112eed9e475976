-- Gaussian Naive Bayes parameters over all ordinal feature rows.
WITH e AS (
  SELECT snapshot_date, checkin_date, hotel_name, discount_code,
         original_price - discount_price AS discount_diff
  FROM offer_snapshots
), best AS (
  SELECT snapshot_date, checkin_date, hotel_name,
         CASE WHEN discount_diff IS NULL THEN NULL ELSE discount_code END AS discount_code,
         CAST(abs(date_diff('day', CAST(snapshot_date AS DATE), checkin_date)) AS DOUBLE) AS day_diff,
         strftime(checkin_date, '%a') AS week_day, discount_diff
  FROM (SELECT *, row_number() OVER (
          PARTITION BY snapshot_date, checkin_date, hotel_name
          ORDER BY discount_diff DESC NULLS LAST, discount_code ASC NULLS LAST) AS rn FROM e)
  WHERE rn = 1
), model_rows AS (
  SELECT *, discount_code AS label FROM best WHERE hotel_name IS NOT NULL AND discount_code IS NOT NULL
), texts AS (
  SELECT snapshot_date, checkin_date, hotel_name, label, day_diff,
         strftime(snapshot_date, '%Y-%m-%d %H:%M:%S') AS t_snapshot,
         strftime(checkin_date, '%Y-%m-%d') AS t_checkin, hotel_name AS t_hotel, week_day AS t_weekday
  FROM model_rows
), ordinal AS (
  SELECT snapshot_date, checkin_date, hotel_name, label,
         CAST(dense_rank() OVER (ORDER BY t_snapshot) - 1 AS DOUBLE) AS f_snapshot,
         CAST(dense_rank() OVER (ORDER BY t_checkin) - 1 AS DOUBLE) AS f_checkin,
         day_diff AS f_day_diff,
         CAST(dense_rank() OVER (ORDER BY t_hotel) - 1 AS DOUBLE) AS f_hotel,
         CAST(dense_rank() OVER (ORDER BY t_weekday) - 1 AS DOUBLE) AS f_weekday
  FROM texts
), long AS (
  SELECT label, 'snapshot' AS feature, f_snapshot AS x FROM ordinal
  UNION ALL SELECT label, 'checkin', f_checkin FROM ordinal
  UNION ALL SELECT label, 'day_diff', f_day_diff FROM ordinal
  UNION ALL SELECT label, 'hotel', f_hotel FROM ordinal
  UNION ALL SELECT label, 'weekday', f_weekday FROM ordinal
), eps AS (
  SELECT 1e-9 * max(v) AS eps FROM (SELECT feature, var_pop(x) AS v FROM long GROUP BY feature)
), gfit AS (
  SELECT label, feature, count(*) AS n, count(*) / (SELECT count(*) FROM ordinal) AS prior,
         avg(x) AS mean, var_pop(x) + (SELECT eps FROM eps) AS variance
  FROM long GROUP BY label, feature
)
SELECT * FROM gfit
