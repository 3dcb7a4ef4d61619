WITH t AS (
  SELECT conso_reelle_kwh, conso_dpe_kwh FROM analysed
  WHERE conso_dpe_kwh IS NOT NULL AND surface_habitable IS NOT NULL AND annee_construction IS NOT NULL
    AND etiquette_dpe IS NOT NULL AND type_batiment IS NOT NULL AND code_region IS NOT NULL
    AND CAST(('0x' || substr(md5('0:' || numero_dpe || ':' || CAST(annee_enedis AS VARCHAR)), 1, 8)) AS UBIGINT)
      / 4294967296.0 < 0.2)
SELECT avg(abs(conso_reelle_kwh - conso_dpe_kwh)) AS mae,
  sqrt(avg((conso_reelle_kwh - conso_dpe_kwh) ^ 2)) AS rmse,
  CASE WHEN var_pop(conso_reelle_kwh) * count(*) > 0
    THEN 1 - sum((conso_reelle_kwh - conso_dpe_kwh) ^ 2) / (var_pop(conso_reelle_kwh) * count(*)) END AS r2,
  count(*) AS n_test
FROM t
