SELECT etiquette_dpe, count(conso_reelle_kwh) AS nombre_de_logement,
  round_even(avg(conso_reelle_kwh), 0) AS conso_moy_kwh, round_even(stddev_samp(conso_reelle_kwh), 0) AS std
FROM segment GROUP BY 1 ORDER BY 1
