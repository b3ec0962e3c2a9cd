"""Scalar column functions: native Spark expressions, no Python UDFs."""

from tiplake.functions.columns import *
