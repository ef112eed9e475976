-- Offer rows with exact repeats removed.
SELECT DISTINCT * FROM offer_snapshots
