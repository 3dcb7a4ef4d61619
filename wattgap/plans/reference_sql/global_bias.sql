SELECT avg(ecart_kwh_logement) AS biais_moyen_kwh, stddev_samp(ecart_kwh_logement) AS std_biais_kwh,
       avg(ratio_reel_sur_dpe) AS ratio_moyen
FROM analysed
