-- One row per scored row and code position with its score.
SELECT row_id, model_name, label, CAST(i AS INTEGER) AS code, probability[i] AS score
FROM scored_offers, range(1, len(probability) + 1) AS t(i)
WHERE probability IS NOT NULL
