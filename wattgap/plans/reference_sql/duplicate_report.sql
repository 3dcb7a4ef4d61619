SELECT n_before, n_after, n_before - n_after AS n_removed FROM (
  SELECT (SELECT count(*) FROM meter_readings) AS n_before,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_readings) d) AS n_after) c
