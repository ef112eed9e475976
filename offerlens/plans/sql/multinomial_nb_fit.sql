-- Multinomial Naive Bayes parameters (smoothing 1) over all ordinal feature rows.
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
), mclass AS (
  SELECT label, count(*) AS n,
         sum(f_snapshot) AS s_snapshot, sum(f_checkin) AS s_checkin, sum(f_day_diff) AS s_day_diff,
         sum(f_hotel) AS s_hotel, sum(f_weekday) AS s_weekday
  FROM ordinal GROUP BY label
), mfit AS (
  SELECT label, feature,
         ln((n + 1) / ((SELECT sum(n) FROM mclass) + (SELECT count(*) FROM mclass))) AS log_prior,
         ln((s + 1) / (s_snapshot + s_checkin + s_day_diff + s_hotel + s_weekday + 5)) AS log_likelihood
  FROM (SELECT *, 'snapshot' AS feature, s_snapshot AS s FROM mclass
        UNION ALL SELECT *, 'checkin', s_checkin FROM mclass
        UNION ALL SELECT *, 'day_diff', s_day_diff FROM mclass
        UNION ALL SELECT *, 'hotel', s_hotel FROM mclass
        UNION ALL SELECT *, 'weekday', s_weekday FROM mclass)
)
SELECT * FROM mfit
