"""tablelens: profiling, feature preparation, clustering, factor models,
recommendation, regression model selection, evaluation and explanation
as Spark DataFrame jobs.

Every public job takes DataFrames (or a folder of Parquet tables) and
returns DataFrames. Only model-sized state -- column statistics, cluster
centres, a p x p Gram matrix, fitted trees -- ever reaches the Spark
driver; input rows are never collected.
"""

__version__ = "0.1.0"
