"""Shared fixtures for the Spark session and input tables."""

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from chargebook.session import (
    CHECKPOINT_SETTING,
    build_session,
    get_local_mode_settings,
)
from tests.building import append_parquet_file
from tests.comparing import executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **get_local_mode_settings(4),
        # Allow two attempts per task, because some tests deliberately fail the first.
        "spark.master": "local[4, 2]",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture
def setting(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def override(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_automatic_broadcasts(setting):
    """Disable automatic broadcast joins in both static planning and adaptive execution."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def checked_plans(spark, monkeypatch):
    """Check the plan on every checkpoint and write; return the checker for other DataFrames."""

    def check_plan(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(df)
        )
        return df

    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: DataFrameWriter(check_plan(df)))
    )
    return check_plan


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a named query against input tables given as lists of rows."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            append_parquet_file(spark, tmp_path, name, rows)
        return query(spark, str(tmp_path))

    return run_query
