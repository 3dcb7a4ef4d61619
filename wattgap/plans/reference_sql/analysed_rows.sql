WITH valid AS (
  SELECT *, conso_logement_kwh AS conso_reelle_kwh, conso_5_usages_ef AS conso_dpe_kwh
  FROM linked_dwellings
  WHERE conso_logement_kwh > 0 AND conso_5_usages_ef > 0
    AND NOT isnan(conso_logement_kwh) AND NOT isnan(conso_5_usages_ef)
),
trimmed AS (
  SELECT valid.* FROM valid, (SELECT quantile_cont(conso_dpe_kwh, 0.995) AS cut FROM valid) q
  WHERE valid.conso_dpe_kwh <= q.cut
),
analysed AS (
  SELECT *,
    conso_reelle_kwh - conso_dpe_kwh AS ecart_kwh_logement,
    (conso_reelle_kwh - conso_dpe_kwh) / conso_dpe_kwh AS ecart_relatif,
    conso_reelle_kwh / conso_dpe_kwh AS ratio_reel_sur_dpe,
    CASE WHEN surface_habitable IS NULL OR surface_habitable = 0 THEN NULL
      ELSE conso_reelle_kwh / surface_habitable END AS conso_reelle_kwh_m2,
    CASE WHEN surface_habitable IS NULL OR surface_habitable = 0 THEN NULL
      ELSE conso_dpe_kwh / surface_habitable END AS conso_dpe_kwh_m2
  FROM trimmed
),
segment AS (
  SELECT * FROM analysed
  WHERE code_region IS NOT NULL AND type_batiment IS NOT NULL AND periode_construction IS NOT NULL
    AND etiquette_dpe IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
)
