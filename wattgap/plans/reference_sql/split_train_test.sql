SELECT numero_dpe, annee_enedis, conso_dpe_kwh, surface_habitable, annee_construction,
  etiquette_dpe, type_batiment, code_region, conso_reelle_kwh,
  coalesce(CAST(('0x' || substr(md5('0:' || numero_dpe || ':' || CAST(annee_enedis AS VARCHAR)), 1, 8)) AS UBIGINT)
    / 4294967296.0 < 0.2, false) AS is_test
FROM analysed
WHERE conso_dpe_kwh IS NOT NULL AND surface_habitable IS NOT NULL AND annee_construction IS NOT NULL
  AND etiquette_dpe IS NOT NULL AND type_batiment IS NOT NULL AND code_region IS NOT NULL
