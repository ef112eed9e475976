-- Per model: scorecard figures and micro and macro ROC areas.
WITH rows AS (
  SELECT * FROM scored_offers WHERE label IS NOT NULL AND probability IS NOT NULL
), codes AS (
  SELECT DISTINCT model_name, label AS code FROM rows
), pairs AS (
  SELECT r.model_name, c.code, r.probability[c.code] AS score, r.label = c.code AS positive
  FROM rows r JOIN codes c ON r.model_name = c.model_name
  WHERE r.probability[c.code] IS NOT NULL
), by_score AS (
  SELECT model_name, code, score,
         count(*) FILTER (WHERE positive) AS pos, count(*) FILTER (WHERE NOT positive) AS neg
  FROM pairs GROUP BY ALL
), cum AS (
  SELECT model_name, code, score AS threshold,
         sum(pos) OVER (PARTITION BY model_name, code ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cpos,
         sum(neg) OVER (PARTITION BY model_name, code ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cneg,
         sum(pos) OVER (PARTITION BY model_name, code) AS p,
         sum(neg) OVER (PARTITION BY model_name, code) AS q
  FROM by_score
), per_class AS (
  SELECT model_name, code, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
  FROM (SELECT DISTINCT model_name, code FROM by_score)
  UNION ALL
  SELECT model_name, code, threshold,
         CASE WHEN q = 0 THEN NULL ELSE cneg / q END, CASE WHEN p = 0 THEN NULL ELSE cpos / p END
  FROM cum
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
), valid AS (
  SELECT model_name, code FROM per_class GROUP BY ALL HAVING count(*) FILTER (WHERE fpr IS NULL) = 0
), pts AS (
  SELECT c.model_name, c.code, c.fpr, min(c.tpr) AS lo, max(c.tpr) AS hi
  FROM per_class c JOIN valid v ON c.model_name = v.model_name AND c.code = v.code GROUP BY ALL
), grid AS (
  SELECT DISTINCT g.model_name, v.code, g.fpr
  FROM pts g JOIN valid v ON g.model_name = v.model_name
), located AS (
  SELECT g.model_name, g.code, g.fpr,
         (SELECT hi FROM pts p WHERE p.model_name = g.model_name AND p.code = g.code AND p.fpr = g.fpr) AS exact,
         (SELECT max(fpr) FROM pts p WHERE p.model_name = g.model_name AND p.code = g.code AND p.fpr < g.fpr) AS f1,
         (SELECT min(fpr) FROM pts p WHERE p.model_name = g.model_name AND p.code = g.code AND p.fpr > g.fpr) AS f2
  FROM grid g
), interp AS (
  SELECT l.model_name, l.code, l.fpr,
         coalesce(l.exact, b.hi + (a.lo - b.hi) * (l.fpr - l.f1) / (l.f2 - l.f1)) AS tpr
  FROM located l
  LEFT JOIN pts b ON b.model_name = l.model_name AND b.code = l.code AND b.fpr = l.f1
  LEFT JOIN pts a ON a.model_name = l.model_name AND a.code = l.code AND a.fpr = l.f2
), macro AS (
  SELECT model_name, fpr, avg(tpr) AS tpr FROM interp GROUP BY ALL
), areas AS (
  SELECT model_name, CAST(code AS VARCHAR) AS curve,
         CASE WHEN count(*) FILTER (WHERE fpr IS NULL) > 0 THEN NULL ELSE coalesce(sum(step), 0.0) END AS auc
  FROM (SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS step FROM per_class
        WINDOW w AS (PARTITION BY model_name, code ORDER BY fpr, tpr))
  GROUP BY ALL
  UNION ALL
  SELECT model_name, 'micro', coalesce(sum(step), 0.0)
  FROM (SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS step FROM micro
        WINDOW w AS (PARTITION BY model_name ORDER BY fpr, tpr))
  GROUP BY ALL
  UNION ALL
  SELECT model_name, 'macro', coalesce(sum(step), 0.0)
  FROM (SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS step FROM macro
        WINDOW w AS (PARTITION BY model_name ORDER BY fpr, tpr))
  GROUP BY ALL
), srows AS (
  SELECT * FROM scored_offers WHERE label IS NOT NULL AND prediction IS NOT NULL
), classes AS (
  SELECT DISTINCT model_name, label AS cls FROM srows
  UNION SELECT DISTINCT model_name, prediction FROM srows
), counts AS (
  SELECT c.model_name, c.cls AS label,
         count(*) FILTER (WHERE r.label = c.cls AND r.prediction = c.cls) AS tp,
         count(*) FILTER (WHERE r.label <> c.cls AND r.prediction = c.cls) AS fp,
         count(*) FILTER (WHERE r.label = c.cls AND r.prediction <> c.cls) AS fn,
         count(*) FILTER (WHERE r.label <> c.cls AND r.prediction <> c.cls) AS tn
  FROM classes c JOIN srows r ON r.model_name = c.model_name
  GROUP BY c.model_name, c.cls
), card AS (
  SELECT r.model_name, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
         (SELECT 100.0 * avg(CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END)
          FROM counts c WHERE c.model_name = r.model_name) AS macro_precision_pct
  FROM srows r GROUP BY r.model_name
)
SELECT c.model_name, c.n, 100.0 * c.accuracy AS accuracy_pct, c.macro_precision_pct,
       (SELECT auc FROM areas a WHERE a.model_name = c.model_name AND a.curve = 'micro') AS micro_auc,
       (SELECT auc FROM areas a WHERE a.model_name = c.model_name AND a.curve = 'macro') AS macro_auc
FROM card c
