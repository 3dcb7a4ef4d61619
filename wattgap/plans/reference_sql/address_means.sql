SELECT address_ban, avg(conso_dpe_kwh) AS conso_dpe_moy, avg(conso_reelle_kwh) AS conso_reelle_moy
FROM analysed WHERE address_ban IS NOT NULL GROUP BY 1 ORDER BY 1
