SELECT numero_dpe, etiquette_dpe,
  CASE WHEN etiquette_dpe IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN CAST(instr('ABCDEFG', etiquette_dpe) AS INTEGER) END AS etiquette_dpe_num,
  etiquette_ges,
  CASE WHEN etiquette_ges IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN CAST(instr('ABCDEFG', etiquette_ges) AS INTEGER) END AS etiquette_ges_num
FROM certificates
