"""parcelframe: cleaning, profiling and price modelling of home-sale records on Spark.

Every operator is a plain function over DataFrames that composes with
``DataFrame.transform``.  Rows stay on the cluster; only schemas, small
p x p moment matrices and model parameters reach the Spark driver.
"""

__version__ = "0.1.0"
