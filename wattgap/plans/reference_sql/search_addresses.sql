SELECT address_ban, numero_dpe, annee_enedis, annee_dpe_matched, etiquette_dpe
FROM linked_dwellings WHERE regexp_matches(address_ban, 'allée', 'i')
