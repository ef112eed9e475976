-- Label and the five hashed-classifier features per model row.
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
), hashed AS (
  SELECT hotel_name, 'b' || q || list_aggregate(list_transform(
           regexp_extract_all(hex(encode(hotel_name)), '..'),
           lambda b: CASE WHEN b = '5C' THEN '\\'
                     WHEN b = hex(q) THEN '\' || q
                     WHEN b = '09' THEN '\t'
                     WHEN b = '0A' THEN '\n'
                     WHEN b = '0D' THEN '\r'
                     WHEN ('0x' || b)::INTEGER < 32 OR ('0x' || b)::INTEGER > 126 THEN '\x' || lower(b)
                     ELSE chr(('0x' || b)::INTEGER) END), 'string_agg', '') || q AS hashed_text
  FROM (SELECT DISTINCT hotel_name,
               CASE WHEN contains(hotel_name, '''') AND NOT contains(hotel_name, '"') THEN '"' ELSE '''' END AS q
        FROM model_rows WHERE hotel_name IS NOT NULL)
)
SELECT m.snapshot_date, m.checkin_date, m.hotel_name, m.label,
       CAST(epoch_us(m.snapshot_date) / 1e6 AS DOUBLE) AS snapshot_epoch,
       CAST(date_diff('day', DATE '1970-01-01', m.checkin_date) AS DOUBLE) * 86400 AS checkin_epoch,
       CAST(CAST(('0x' || substr(md5(h.hashed_text), 1, 16)) AS UBIGINT) AS DOUBLE) AS hotel_hash,
       m.day_diff,
       CAST(CASE m.week_day WHEN 'Sun' THEN 1 WHEN 'Mon' THEN 2 WHEN 'Tue' THEN 3 WHEN 'Wed' THEN 4
            WHEN 'Thu' THEN 5 WHEN 'Fri' THEN 6 WHEN 'Sat' THEN 7 END AS DOUBLE) AS weekday_num
FROM model_rows m JOIN hashed h ON h.hotel_name = m.hotel_name
