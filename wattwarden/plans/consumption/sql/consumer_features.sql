SELECT * FROM consumers
