"""Exact positions and latest events, against plain Python."""

from __future__ import annotations

import random

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_views
from tiplake.plans import ops


def test_served_models_equal_sql(spark):
    folder = data_dir("sf0.01")
    con = duck_views(folder)
    accepted = ops.parse_score_requests(spark, folder).where("status = 200").select("request_id").toPandas()
    con.register("accepted", accepted)
    got = ops.served_model_log(spark, folder).collect()
    assert len(got) == len(accepted)
    assert_same_rows(got, con.execute(ops.SERVED_MODEL_LOG_SQL).fetchall())
