SELECT * FROM log_statistics
