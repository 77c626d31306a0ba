"""End-to-end jobs. Each takes (spark, data_dir), reads the tables it needs from the
data folder and returns the result as a DataFrame without collecting it."""
