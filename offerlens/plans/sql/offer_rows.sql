-- The offer rows exactly as landed.
SELECT * FROM offer_snapshots
