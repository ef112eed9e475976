-- Scored rows whose label and prediction differ.
SELECT row_id, model_name, label, prediction FROM scored_offers
WHERE label IS NOT NULL AND prediction IS NOT NULL AND label <> prediction
