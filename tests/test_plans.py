"""Test the physical plan properties that determine behaviour at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from aeromart.operators import facts
from aeromart.queries import analytics, catalogs, checks, flat, responses, star, status
from aeromart.sources.extracts import read_extract
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as out:
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        star.air_quality_hourly,
        star.pollen_daily,
        star.measurements_long,
        flat.flat_air_quality_hourly,
        responses.normalize_payloads,
        responses.repair_staggered,
        catalogs.incremental_plan,
        catalogs.unloaded_ranges,
        checks.check_relationships,
        status.source_health,
        analytics.pollen_with_weather,
        analytics.station_agreement,
    ],
)
def test_queries_do_not_require_broadcast_or_cartesian_joins(
    spark, folder, without_broadcasts, query
):
    assert not re.search("Broadcast|Cartesian", _explain_plan(query(spark, folder)))


def test_incremental_run_matches_sql_without_broadcasts(
    spark, folder, without_broadcasts
):
    assert_matches_sql(spark, folder, "incremental_run")


def test_hourly_view_uses_partial_aggregation_before_first_shuffle(spark, folder):
    nodes = re.findall(
        "Exchange|partial_|FileScan", _explain_plan(star.hourly_slots(spark, folder))
    )
    assert all(
        parent == "partial_"
        for parent, node in zip(nodes, nodes[1:])
        if node == "FileScan"
    )


def test_hourly_view_pushes_down_date_filter_and_prunes_columns(spark, folder):
    view_df = star.air_quality_hourly(spark, folder).filter(
        "observed_date >= DATE '2026-03-01'"
    )
    plan = _explain_plan(view_df, "formatted")
    assert plan.count("GreaterThanOrEqual(observed_at,2026-03-01") == 2
    assert "source_row_hash" not in plan


def test_clustered_hourly_fact_uses_single_shuffle(spark, folder):
    fact_df = facts.build_clustered_hourly_fact(
        read_extract(spark, folder, "measurements")
    )
    assert _explain_plan(fact_df).count("Exchange") == 1


def test_no_shuffle_or_python_udf_after_explode(spark, folder):
    post_explode_plan = _explain_plan(
        responses.normalize_payloads(spark, folder)
    ).split("posexplode")[0]
    assert "Window" in post_explode_plan
    assert not re.search("Exchange|Python", post_explode_plan)


def test_rankings_apply_top_n_limit_per_partition(spark, folder):
    assert "TakeOrderedAndProject" in _explain_plan(status.recent_runs(spark, folder))
    ranking_plan = _explain_plan(analytics.city_daily_ranking(spark, folder))
    assert re.search("WindowGroupLimit.*Partial", ranking_plan)
