-- Per model: scored rows, accuracy, error rate and macro precision.
WITH rows AS (
  SELECT * FROM scored_offers WHERE label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
  SELECT DISTINCT model_name, label AS cls FROM rows
  UNION SELECT DISTINCT model_name, prediction FROM rows
), counts AS (
  SELECT c.model_name, c.cls AS label,
         count(*) FILTER (WHERE r.label = c.cls AND r.prediction = c.cls) AS tp,
         count(*) FILTER (WHERE r.label <> c.cls AND r.prediction = c.cls) AS fp,
         count(*) FILTER (WHERE r.label = c.cls AND r.prediction <> c.cls) AS fn,
         count(*) FILTER (WHERE r.label <> c.cls AND r.prediction <> c.cls) AS tn
  FROM classes c JOIN rows r ON r.model_name = c.model_name
  GROUP BY c.model_name, c.cls
), card AS (
  SELECT r.model_name, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
         (SELECT 100.0 * avg(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END)
          FROM counts c WHERE c.model_name = r.model_name) AS macro_precision_pct
  FROM rows r GROUP BY r.model_name
)
SELECT model_name, n, accuracy, 1.0 - accuracy AS error_rate, 100.0 * accuracy AS accuracy_pct,
       macro_precision_pct FROM card
