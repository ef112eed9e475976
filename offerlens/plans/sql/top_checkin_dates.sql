-- The 40 check-in dates with most offer rows; ties by the earlier date.
SELECT CAST(rank AS INTEGER) AS rank, checkin_date, n FROM (
  SELECT checkin_date, n, row_number() OVER (ORDER BY n DESC, checkin_date ASC) AS rank
  FROM (SELECT checkin_date, count(*) AS n FROM offer_snapshots GROUP BY checkin_date)
) WHERE rank <= 40
