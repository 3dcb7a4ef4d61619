SELECT address_ban, numero_dpe, etiquette_dpe, ratio_reel_sur_dpe
FROM analysed WHERE etiquette_dpe IS NOT NULL AND ratio_reel_sur_dpe IS NOT NULL
