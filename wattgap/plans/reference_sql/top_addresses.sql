SELECT address_ban, count(*) AS nb_occurrences FROM linked_dwellings
WHERE address_ban IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
