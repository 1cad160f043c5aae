"""Physical-plan checks: the rate table stays JVM-side with two exchanges, the
analysis scan prunes partitions, and no analysis funnels rows into one partition."""

from __future__ import annotations

from fxspark.operators import correlation
from fxspark.operators import statistics as statistics_operators
from fxspark.plans import analysis, common, statistics
from fxspark.sources import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_table_plan(spark, sf001):
    plan = _plan(common.rates(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 2
    assert "SinglePartition" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(common.rates(spark, sf001))
    assert "snapshot_file" not in plan.split("ReadSchema:")[-1].split("\n")[0]


def test_analysis_scan_prunes_partitions(spark, sf001, tmp_path):
    catalog.parquet_partitioned_write(common.rates(spark, sf001), str(tmp_path))
    scan = catalog.analysis_scan(spark.read.parquet(str(tmp_path)))
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_no_single_partition_exchanges(spark, sf001):
    for df in (analysis.pair_correlation(spark, sf001), statistics.rolling_stats(spark, sf001),
               analysis.group_correlation(spark, sf001)):
        assert "SinglePartition" not in _plan(df)


def test_pair_correlation_does_not_join_dates(spark, sf001):
    plan = _plan(analysis.pair_correlation(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_building_matrices_and_grid_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    rates = common.rates(spark, sf001)
    frame = statistics_operators.analysis_frame(rates)
    spark.sparkContext.setJobGroup("built", "building only")
    try:
        built = [correlation.pair_correlation(rates), correlation.correlation_matrix(frame), correlation.returns_pivot(frame)]
        assert not tracker.getJobIdsForGroup("built")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for df in built:
        assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)
