-- Offer rows per hotel name; the null name counts 0.
SELECT hotel_name, count(hotel_name) AS n FROM offer_snapshots GROUP BY hotel_name
