SELECT type_batiment, count(*) AS n, avg(conso_reelle_kwh) AS conso_reelle_moy,
  avg(conso_dpe_kwh) AS conso_dpe_moy, avg(ecart_kwh_logement) AS ecart_moy_kwh,
  stddev_samp(ecart_kwh_logement) AS ecart_std_kwh, avg(ratio_reel_sur_dpe) AS ratio_moy
FROM analysed WHERE type_batiment IS NOT NULL
GROUP BY type_batiment ORDER BY type_batiment
