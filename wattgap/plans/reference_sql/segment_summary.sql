SELECT *, (ratio_moy - 1) * 100 AS ratio_pct, abs(ecart_moy) AS ecart_abs_moy,
  CASE WHEN ecart_moy < 0 THEN 'below' ELSE 'above' END AS direction
FROM (
  SELECT code_region, type_batiment, count(*) AS n, avg(conso_reelle_kwh) AS conso_reelle_moy,
    avg(conso_dpe_kwh) AS conso_dpe_moy, avg(ecart_kwh_logement) AS ecart_moy,
    avg(ratio_reel_sur_dpe) AS ratio_moy,
    quantile_cont(ecart_kwh_logement, 0.25) AS ecart_q25, quantile_cont(ecart_kwh_logement, 0.5) AS ecart_q50,
    quantile_cont(ecart_kwh_logement, 0.75) AS ecart_q75
  FROM analysed WHERE code_region IS NOT NULL AND type_batiment IS NOT NULL
  GROUP BY code_region, type_batiment
) s
ORDER BY code_region, type_batiment
