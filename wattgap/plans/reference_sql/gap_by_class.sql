SELECT etiquette_dpe, count(*) AS n, avg(conso_reelle_kwh) AS conso_reelle_moy,
  avg(conso_dpe_kwh) AS conso_dpe_moy, avg(ecart_kwh_logement) AS ecart_moy_kwh,
  quantile_cont(ecart_kwh_logement, 0.5) AS ecart_med_kwh, stddev_samp(ecart_kwh_logement) AS ecart_std_kwh,
  avg(ratio_reel_sur_dpe) AS ratio_moy, quantile_cont(ratio_reel_sur_dpe, 0.5) AS ratio_med
FROM analysed WHERE etiquette_dpe IS NOT NULL
GROUP BY etiquette_dpe ORDER BY etiquette_dpe
