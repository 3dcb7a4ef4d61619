WITH both_sides AS (
  SELECT adress_ban AS label FROM geocodes WHERE adress_ban IS NOT NULL
  INTERSECT
  SELECT adresse_ban FROM certificates WHERE adresse_ban IS NOT NULL)
SELECT label, (SELECT count(*) FROM both_sides) AS n_shared FROM both_sides ORDER BY label
