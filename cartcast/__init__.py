"""Purchase prediction and top-N recommendation over clickstream events, on Apache Spark.

``functions``  column expressions
``operators``  DataFrame-in, DataFrame-out transformations
``sources``    readers and writers: CSV deliveries, topics, stored tables, indexes, models
``plans``      batch jobs that combine operators and store their results
``streaming``  Structured Streaming jobs
``queries``    each job exposed as a function of a SparkSession and a dataset directory
"""

__version__ = "0.1.0"
