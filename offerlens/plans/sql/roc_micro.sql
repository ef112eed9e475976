-- Micro-averaged ROC curve per model over every (row, code) pair.
WITH rows AS (
  SELECT * FROM scored_offers WHERE label IS NOT NULL AND probability IS NOT NULL
), codes AS (
  SELECT DISTINCT model_name, label AS code FROM rows
), pairs AS (
  SELECT r.model_name, c.code, r.probability[c.code] AS score, r.label = c.code AS positive
  FROM rows r JOIN codes c ON r.model_name = c.model_name
  WHERE r.probability[c.code] IS NOT NULL
), by_score_m AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
  FROM pairs GROUP BY ALL
), cum_m AS (
  SELECT model_name, score AS threshold,
         sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cpos,
         sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cneg,
         sum(pos) OVER (PARTITION BY model_name) AS p,
         sum(neg) OVER (PARTITION BY model_name) AS q
  FROM by_score_m
), micro AS (
  SELECT model_name, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
  FROM (SELECT DISTINCT model_name FROM by_score_m)
  UNION ALL
  SELECT model_name, threshold,
         CASE WHEN q = 0 THEN NULL ELSE cneg / q END, CASE WHEN p = 0 THEN NULL ELSE cpos / p END
  FROM cum_m
)
SELECT * FROM micro
