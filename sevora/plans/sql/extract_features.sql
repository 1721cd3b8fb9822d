SELECT * FROM core
