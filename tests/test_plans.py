"""Physical plans: top-k without a full sort, no row-at-a-time Python,
filters and column choices at the scan, no single-task grouping."""

from __future__ import annotations

import pytest

from millrace.jobs import music, sessions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [music.longest_tracks, music.short_popular_tracks, music.top_artist_by_followers])
def test_top_k_is_take_ordered(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_staging_filter_reaches_scan(spark, sf_small):
    plan = plan_of(music.album_type_distribution(spark, sf_small))
    assert "PushedFilters: [IsNotNull(release_date)]" in plan
    assert "ReadSchema: struct<album_type:string,release_date:timestamp_ntz>" in plan
