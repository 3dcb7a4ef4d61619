SELECT (SELECT count(*) FROM linked_dwellings) AS n_rows,
       (SELECT count(*) FROM analysed) AS n_analysed,
       (SELECT count(DISTINCT address_ban) FROM linked_dwellings) AS n_addresses
