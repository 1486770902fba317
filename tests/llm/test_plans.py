"""Check the physical plans each query executes for properties needed to scale to large corpora."""

import re

import pytest

import corpus_pipeline
from tallyworks.llm import queries, tables


@pytest.fixture
def plans_of(spark, tiny_warehouse, monkeypatch):
    """Provide a function that runs a query and returns all executed physical plans as text."""
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", 0)
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(query):
        spark.range(1).collect()
        first_id = get_latest_execution_id() + 1
        query(spark, tiny_warehouse).write.save(format="noop", mode="append")
        executions = (
            status_store.execution(i).get()
            for i in range(first_id, get_latest_execution_id() + 1)
        )
        return "\n".join(
            execution.physicalPlanDescription() for execution in executions
        )

    return capture_plans


@pytest.mark.parametrize("query", [queries.secret_scan, queries.sharding])
def test_plans_have_no_python_udfs_or_cross_joins(plans_of, query):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans_of(query))


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.token_files,
        queries.benchmark_contamination,
        queries.sequence_packing,
        queries.sharding,
        queries.simhash_dedup,
    ],
)
def test_text_column_is_not_shuffled(plans_of, query):
    plans = plans_of(query)
    assert "text#" in plans and not re.search(r"Exchange\nInput .*\btext#", plans)
    assert not re.search("Cartesian|NestedLoop|source#", plans)


def test_url_filter_prunes_html_column(plans_of):
    assert not re.search("Cartesian|NestedLoop|html#", plans_of(queries.url_filter))


def test_language_filter_runs_inference_once(plans_of):
    def run_language_stage(spark, data_dir):
        return corpus_pipeline.language_id(
            spark, tables.read_documents(spark, data_dir), data_dir
        )

    assert plans_of(run_language_stage).count("language(") == 1
