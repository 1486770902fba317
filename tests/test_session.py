from types import SimpleNamespace

import pytest

from tallyworks.session import (
    new_work_dir,
    apply_default_settings,
    run_concurrently,
    get_shared_dir,
)


def make_stub_session(master, settings):
    """Build a stub SparkSession, since the master of a real session cannot be changed."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, {}))


def test_local_mode_falls_back_to_temp_dir():
    local_session = make_stub_session("local[4]", {})
    first_dir = new_work_dir(local_session, "work")
    second_dir = new_work_dir(local_session, "work")
    assert first_dir != second_dir and first_dir.startswith(
        get_shared_dir(local_session)
    )


def test_default_settings_do_not_override_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with apply_default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_result_order_and_inherits_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark,
            lambda n: (n, context.getLocalProperty("spark.jobGroup.id")),
            range(20),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(n, "nightly") for n in range(20)]
