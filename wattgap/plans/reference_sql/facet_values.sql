SELECT DISTINCT facet, value FROM (
  SELECT 'address' AS facet, address_ban AS value FROM analysed
  UNION ALL SELECT 'year', CAST(annee_dpe_matched AS VARCHAR) FROM analysed
  UNION ALL SELECT 'region', code_region FROM analysed
  UNION ALL SELECT 'type', type_batiment FROM analysed WHERE code_region IS NOT NULL
  UNION ALL SELECT 'period', periode_construction FROM analysed
    WHERE code_region IS NOT NULL AND type_batiment IS NOT NULL
  UNION ALL SELECT 'class', etiquette_dpe FROM analysed
    WHERE code_region IS NOT NULL AND type_batiment IS NOT NULL AND periode_construction IS NOT NULL
      AND etiquette_dpe IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
) f
WHERE value IS NOT NULL
ORDER BY facet, value
