WITH hx AS (SELECT ecart_kwh_logement AS e FROM analysed WHERE ecart_kwh_logement IS NOT NULL),
hr AS (SELECT min(e) AS lo, max(e) AS hi, (max(e) - min(e)) / 45 AS w FROM hx HAVING count(*) > 0),
hb AS (
  SELECT CASE WHEN hr.lo = hr.hi THEN 1
    ELSE least(CAST(floor((e - hr.lo) / hr.w) AS INTEGER) + 1, 45) END AS bin, count(*) AS n
  FROM hx, hr GROUP BY 1),
hg AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 46))
SELECT hg.bin,
  CASE WHEN hr.lo = hr.hi THEN hr.lo ELSE hr.lo + (hg.bin - 1) * hr.w END AS bin_low,
  CASE WHEN hr.lo = hr.hi THEN hr.hi ELSE hr.lo + hg.bin * hr.w END AS bin_high,
  CAST(coalesce(hb.n, 0) AS BIGINT) AS n
FROM hg CROSS JOIN hr LEFT JOIN hb ON hg.bin = hb.bin
WHERE hg.bin = 1 OR hr.lo <> hr.hi
ORDER BY hg.bin
