-- Per distinct hotel name: its UTF-8 bytes as a byte literal and the first 64 bits of that text's MD5.
WITH hashed AS (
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
        FROM offer_snapshots WHERE hotel_name IS NOT NULL)
)
SELECT hotel_name, hashed_text,
       CAST(CAST(('0x' || substr(md5(hashed_text), 1, 16)) AS UBIGINT) AS DOUBLE) AS name_hash
FROM hashed
