SELECT avg(abs(conso_reelle_kwh - conso_dpe_kwh)) AS mae,
  sqrt(avg((conso_reelle_kwh - conso_dpe_kwh) ^ 2)) AS rmse,
  CASE WHEN var_pop(conso_reelle_kwh) * count(*) > 0
    THEN 1 - sum((conso_reelle_kwh - conso_dpe_kwh) ^ 2) / (var_pop(conso_reelle_kwh) * count(*)) END AS r2,
  count(*) AS n
FROM analysed WHERE conso_reelle_kwh IS NOT NULL AND conso_dpe_kwh IS NOT NULL
