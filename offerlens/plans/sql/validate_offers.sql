-- Rows breaking each data rule, with their share of all rows.
WITH t AS (SELECT count(*) AS total FROM offer_snapshots),
copies AS (SELECT count(*) AS c FROM offer_snapshots GROUP BY snapshot_id, snapshot_date, checkin_date, days, original_price, discount_price, discount_code, available_rooms, hotel_name, hotel_stars, loaded_at),
r AS (
  SELECT 'null_hotel' AS rule, count(*) FILTER (WHERE hotel_name IS NULL) AS rows FROM offer_snapshots
  UNION ALL SELECT 'padded_hotel', count(*) FILTER (
      WHERE hotel_name <> regexp_replace(hotel_name, '^\s+|\s+$', '', 'g')) FROM offer_snapshots
  UNION ALL SELECT 'invalid_code', count(*) FILTER (
      WHERE discount_code IS NULL OR discount_code NOT IN (1, 2, 3, 4)) FROM offer_snapshots
  UNION ALL SELECT 'bad_original_price', count(*) FILTER (
      WHERE original_price IS NULL OR original_price <= 0) FROM offer_snapshots
  UNION ALL SELECT 'null_discount_price', count(*) FILTER (WHERE discount_price IS NULL) FROM offer_snapshots
  UNION ALL SELECT 'fractional_price', count(*) FILTER (
      WHERE discount_price <> floor(discount_price)) FROM offer_snapshots
  UNION ALL SELECT 'price_increase', count(*) FILTER (
      WHERE discount_price > original_price) FROM offer_snapshots
  UNION ALL SELECT 'checkin_before_snapshot', count(*) FILTER (
      WHERE checkin_date < CAST(snapshot_date AS DATE)) FROM offer_snapshots
  UNION ALL SELECT 'repeated_row', coalesce(sum(c - 1), 0) FROM copies
)
SELECT rule, CAST(rows AS BIGINT) AS rows, rows / total AS share FROM r, t
