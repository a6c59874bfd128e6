"""Every report with a SQL statement matches DuckDB over the same tables."""

import pytest
from conftest import data_dir

import oracle
from strata.plans import reports as R

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", oracle.sql_names())
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    problem = oracle.diff(getattr(R, name)(spark, folder), folder, oracle.sql_text(name))
    assert problem is None, problem


@pytest.fixture()
def shuffled_joins(spark):
    """Force every lookup join onto the shuffle path, with hot keys split off."""
    spark.conf.set("strata.join.broadcastMaxRows", "5")
    spark.conf.set("strata.join.hotKeyRows", "200")
    yield
    spark.conf.unset("strata.join.broadcastMaxRows")
    spark.conf.unset("strata.join.hotKeyRows")
