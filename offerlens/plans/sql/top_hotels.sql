-- The 150 hotels with most offer rows; ties by name, the null group last.
SELECT CAST(rank AS INTEGER) AS rank, hotel_name, n FROM (
  SELECT hotel_name, n, row_number() OVER (ORDER BY n DESC, hotel_name ASC NULLS LAST) AS rank
  FROM (SELECT hotel_name, count(hotel_name) AS n FROM offer_snapshots GROUP BY hotel_name)
) WHERE rank <= 150
