SELECT etiquette_dpe, usage, conso_kwh FROM (
  SELECT etiquette_dpe, 'conso_chauffage_ef' AS usage, conso_chauffage_ef AS conso_kwh FROM linked_dwellings
  UNION ALL SELECT etiquette_dpe, 'conso_ecs_ef', conso_ecs_ef FROM linked_dwellings
  UNION ALL SELECT etiquette_dpe, 'conso_refroidissement_ef', conso_refroidissement_ef FROM linked_dwellings
  UNION ALL SELECT etiquette_dpe, 'conso_eclairage_ef', conso_eclairage_ef FROM linked_dwellings
  UNION ALL SELECT etiquette_dpe, 'conso_auxiliaires_ef', conso_auxiliaires_ef FROM linked_dwellings
) u
WHERE conso_kwh IS NOT NULL AND NOT isnan(conso_kwh)
