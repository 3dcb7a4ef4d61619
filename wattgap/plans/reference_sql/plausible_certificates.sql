SELECT * FROM certificates
WHERE type_batiment IN ('maison', 'appartement')
  AND NOT isnan(surface_habitable_logement) AND surface_habitable_logement BETWEEN 9 AND 500
  AND NOT isnan(conso_5_usages_par_m2_ep) AND conso_5_usages_par_m2_ep BETWEEN 50 AND 800
  AND etiquette_dpe IS NOT NULL
