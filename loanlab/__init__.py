"""Loan-level mortgage default analytics and modelling on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources`` readers and writers.
``plans`` and ``streaming`` compose them into jobs that take a SparkSession and a data directory.
"""

__version__ = "0.1.0"
