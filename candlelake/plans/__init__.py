"""Jobs: each takes a SparkSession and the folder of raw tables and returns a
DataFrame.  Jobs that write tables put them under the session's shared
checkpoint folder and return what they read back."""
