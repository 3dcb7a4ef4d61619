WITH pc AS (SELECT etiquette_dpe AS c, count(*) AS n, avg(conso_reelle_kwh) AS conso FROM segment GROUP BY 1)
SELECT a.c AS classe_depart, b.c AS classe_arrivee, a.n AS n_depart, b.n AS n_arrivee,
  a.conso AS conso_depart, b.conso AS conso_arrivee, a.conso - b.conso AS gain_kwh
FROM pc a JOIN pc b ON a.c <> b.c
ORDER BY 1, 2
