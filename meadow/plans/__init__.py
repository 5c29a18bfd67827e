"""Jobs over the project's source tables.

Each job takes a SparkSession and the folder holding the tables and returns
the job's result as a DataFrame. Jobs that write tables write them under the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""
