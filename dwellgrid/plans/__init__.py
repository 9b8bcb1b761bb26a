"""Jobs: each function takes a SparkSession and a data folder and returns the
DataFrame of one result, built from the operators over the folder's tables."""
