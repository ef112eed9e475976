-- Every pair of a top-40 date and a valid code present, with its key text.
WITH top_d AS (
  SELECT checkin_date FROM (
    SELECT checkin_date, row_number() OVER (ORDER BY n DESC, checkin_date ASC) AS rank
    FROM (SELECT checkin_date, count(*) AS n FROM offer_snapshots GROUP BY checkin_date))
  WHERE rank <= 40
), codes AS (
  SELECT DISTINCT discount_code FROM offer_snapshots WHERE discount_code IN (1, 2, 3, 4)
), grid AS (
  SELECT d.checkin_date, c.discount_code,
         strftime(d.checkin_date, '%Y-%m-%d') || '_' || CAST(c.discount_code AS VARCHAR) AS date_code
  FROM top_d d CROSS JOIN codes c
)
SELECT * FROM grid
