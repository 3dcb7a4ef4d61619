SELECT * FROM segment
