WITH pc AS (
  SELECT code_region AS r, etiquette_dpe AS c, count(*) AS n, avg(conso_reelle_kwh) AS conso
  FROM segment GROUP BY 1, 2),
ranked AS (
  SELECT a.r AS code_region, a.c AS classe_depart, b.c AS classe_arrivee, a.conso - b.conso AS gain_kwh,
    CAST(instr('ABCDEFG', a.c) - instr('ABCDEFG', b.c) AS INTEGER) AS n_classes
  FROM pc a JOIN pc b ON a.r = b.r AND instr('ABCDEFG', b.c) < instr('ABCDEFG', a.c)),
costed AS (
  SELECT *, gain_kwh * 0.2 AS saving_eur,
    CAST(80 AS DOUBLE) * CAST(CASE WHEN n_classes = 1 THEN 300 WHEN n_classes = 2 THEN 350 ELSE 400 END AS DOUBLE) AS cost_eur
  FROM ranked)
SELECT code_region, classe_depart, classe_arrivee, n_classes, gain_kwh, saving_eur, cost_eur,
  CASE WHEN saving_eur > 0 AND cost_eur / saving_eur < 1000 THEN cost_eur / saving_eur END AS payback_years
FROM costed ORDER BY 1, 2, 3
