"""Jobs: each reads the raw tables of one folder and runs a whole query.

Every job is a function ``(spark, source_dir) -> DataFrame``.  Stages that
several jobs share (raw zone, clean table, feature table, trained model) are
written once to the lake and reused while the input folder is unchanged.
"""
