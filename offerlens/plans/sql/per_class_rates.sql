-- Per model and class: the four counts and their rates in percent.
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
)
SELECT model_name, label, tp, fp, fn, tn,
       CASE WHEN tp + fn = 0 THEN NULL ELSE 100.0 * tp / (tp + fn) END AS tpr_pct,
       CASE WHEN tn + fp = 0 THEN NULL ELSE 100.0 * tn / (tn + fp) END AS tnr_pct,
       CASE WHEN fp + tn = 0 THEN NULL ELSE 100.0 * fp / (fp + tn) END AS fpr_pct,
       CASE WHEN tp + fn = 0 THEN NULL ELSE 100.0 * fn / (tp + fn) END AS fnr_pct
FROM counts
