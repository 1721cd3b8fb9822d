SELECT * FROM ranks
