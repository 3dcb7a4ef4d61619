SELECT 'conso_reelle_kwh' AS variable, count(conso_reelle_kwh) AS count, avg(conso_reelle_kwh) AS mean, stddev_samp(conso_reelle_kwh) AS std,
  min(conso_reelle_kwh) AS min, quantile_cont(conso_reelle_kwh, 0.25) AS q25, quantile_cont(conso_reelle_kwh, 0.5) AS q50,
  quantile_cont(conso_reelle_kwh, 0.75) AS q75, max(conso_reelle_kwh) AS max
FROM analysed
UNION ALL
SELECT 'conso_dpe_kwh' AS variable, count(conso_dpe_kwh) AS count, avg(conso_dpe_kwh) AS mean, stddev_samp(conso_dpe_kwh) AS std,
  min(conso_dpe_kwh) AS min, quantile_cont(conso_dpe_kwh, 0.25) AS q25, quantile_cont(conso_dpe_kwh, 0.5) AS q50,
  quantile_cont(conso_dpe_kwh, 0.75) AS q75, max(conso_dpe_kwh) AS max
FROM analysed
UNION ALL
SELECT 'ecart_kwh_logement' AS variable, count(ecart_kwh_logement) AS count, avg(ecart_kwh_logement) AS mean, stddev_samp(ecart_kwh_logement) AS std,
  min(ecart_kwh_logement) AS min, quantile_cont(ecart_kwh_logement, 0.25) AS q25, quantile_cont(ecart_kwh_logement, 0.5) AS q50,
  quantile_cont(ecart_kwh_logement, 0.75) AS q75, max(ecart_kwh_logement) AS max
FROM analysed
UNION ALL
SELECT 'ecart_relatif' AS variable, count(ecart_relatif) AS count, avg(ecart_relatif) AS mean, stddev_samp(ecart_relatif) AS std,
  min(ecart_relatif) AS min, quantile_cont(ecart_relatif, 0.25) AS q25, quantile_cont(ecart_relatif, 0.5) AS q50,
  quantile_cont(ecart_relatif, 0.75) AS q75, max(ecart_relatif) AS max
FROM analysed
UNION ALL
SELECT 'ratio_reel_sur_dpe' AS variable, count(ratio_reel_sur_dpe) AS count, avg(ratio_reel_sur_dpe) AS mean, stddev_samp(ratio_reel_sur_dpe) AS std,
  min(ratio_reel_sur_dpe) AS min, quantile_cont(ratio_reel_sur_dpe, 0.25) AS q25, quantile_cont(ratio_reel_sur_dpe, 0.5) AS q50,
  quantile_cont(ratio_reel_sur_dpe, 0.75) AS q75, max(ratio_reel_sur_dpe) AS max
FROM analysed
