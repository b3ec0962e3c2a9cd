"""tiplake: a PySpark engine for the taxi-tip workload.

Raw trip files are landed, profiled, cleaned and partitioned; features are
built with zone encodings and zone-history windows and split by time;
boosted-tree regressors are trained by Spark jobs and compared with simple
baselines; tables and streams are scored; errors are analysed and a quality
gate decides promotion.  Side jobs report on landed files, service logs,
training runs, audit events, storage inventory and costs.

Every operator is a ``DataFrame -> DataFrame`` function (see ``operators``,
``functions``, ``sources``, ``models``, ``streaming``); ``plans`` holds the
jobs that read the raw tables from a folder and run a whole query.
"""

__all__ = ["session", "schemas"]
