-- Per model, counts of actual by predicted code over every pair of its classes.
WITH rows AS (
  SELECT * FROM scored_offers WHERE label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
  SELECT DISTINCT model_name, label AS cls FROM rows
  UNION SELECT DISTINCT model_name, prediction FROM rows
), counts AS (
  SELECT model_name, label, prediction, count(*) AS n FROM rows GROUP BY ALL
)
SELECT a.model_name, a.cls AS actual, p.cls AS predicted, coalesce(c.n, 0) AS n
FROM classes a JOIN classes p ON a.model_name = p.model_name
LEFT JOIN counts c ON c.model_name = a.model_name AND c.label = a.cls AND c.prediction = p.cls
