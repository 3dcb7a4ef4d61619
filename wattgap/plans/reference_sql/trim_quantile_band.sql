SELECT valid.*
FROM valid, (
  SELECT quantile_cont(conso_reelle_kwh, 0.01) AS rl, quantile_cont(conso_reelle_kwh, 0.99) AS rh,
         quantile_cont(conso_dpe_kwh, 0.01) AS dl, quantile_cont(conso_dpe_kwh, 0.99) AS dh
  FROM valid) b
WHERE valid.conso_reelle_kwh BETWEEN b.rl AND b.rh AND valid.conso_dpe_kwh BETWEEN b.dl AND b.dh
