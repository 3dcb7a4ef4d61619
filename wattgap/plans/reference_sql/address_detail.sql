SELECT address_ban, annee_dpe_matched, etiquette_dpe, conso_dpe_kwh, conso_reelle_kwh
FROM analysed WHERE address_ban IS NOT NULL
ORDER BY address_ban, annee_dpe_matched NULLS LAST
