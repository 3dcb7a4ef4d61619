SELECT numero_dpe,
  CASE WHEN NOT isnan(conso_5_usages_ef) THEN conso_5_usages_ef END AS conso_theorique_logement_kwh_an,
  CASE WHEN NOT isnan(conso_5_usages_par_m2_ef) THEN conso_5_usages_par_m2_ef END AS conso_theorique_kwh_m2_an
FROM certificates
