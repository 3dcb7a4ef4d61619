SELECT * FROM valid
