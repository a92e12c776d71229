"""Plan shape: filters reach the scan, stateless jobs run no Python, joins pair by key."""

from keelson.plans import changes, entities, metrics, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(entities.member_stats_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,Member)]" in plan


def test_stateless_jobs_run_no_python(spark, sf001):
    for job in (changes.change_diff_lines, metrics.metric_point_store, entities.member_json_decode,
                tables.apply_actions, metrics.jmx_point_collection, changes.member_team_asof_join):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_joins_are_keyed(spark, sf001):
    for job in (entities.member_team_enrichment, metrics.jmx_point_collection, changes.member_team_current_view,
                metrics.current_share):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
