SELECT * FROM analysed
