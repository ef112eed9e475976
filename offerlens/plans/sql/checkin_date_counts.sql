-- Offer rows per check-in date.
SELECT checkin_date, count(*) AS n FROM offer_snapshots GROUP BY checkin_date
