WITH pc AS (SELECT etiquette_dpe AS c, count(*) AS n, avg(conso_reelle_kwh) AS conso FROM segment GROUP BY 1),
gains AS (SELECT a.c AS dep, b.c AS arr, a.conso - b.conso AS gain_kwh FROM pc a JOIN pc b ON a.c <> b.c),
ranked AS (
  SELECT d.dwelling_id, g.arr AS classe_arrivee, g.gain_kwh, d.surface_habitable AS surface,
    CAST(instr('ABCDEFG', g.dep) - instr('ABCDEFG', g.arr) AS INTEGER) AS n_classes
  FROM dwellings_to_score d JOIN gains g ON d.etiquette_dpe = g.dep
  WHERE d.etiquette_dpe IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AND instr('ABCDEFG', g.arr) < instr('ABCDEFG', g.dep)),
costed AS (
  SELECT *, gain_kwh * 0.2 AS saving_eur,
    surface * CASE WHEN n_classes = 1 THEN 300.0 WHEN n_classes = 2 THEN 350.0 ELSE 400.0 END AS cost_eur
  FROM ranked)
SELECT dwelling_id, classe_arrivee, n_classes, gain_kwh, saving_eur, cost_eur,
  CASE WHEN saving_eur > 0 AND cost_eur / saving_eur < 1000 THEN cost_eur / saving_eur END AS payback_years
FROM costed
