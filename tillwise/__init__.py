"""E-commerce sales and customer retention analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` contains generic DataFrame algorithms,
and ``sources`` contains readers and writers. ``plans`` and ``streaming`` combine them into jobs.
Each job is a function that takes a Spark session and an input directory and returns a DataFrame.
"""
