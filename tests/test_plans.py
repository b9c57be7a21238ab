"""Compare each plan with its reference SQL on stored, edge-case and empty tables.

On the stored tables, plans that write output run twice in the same directory to check idempotency.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, get_reference_sql
from txfeatures.operators.skew import MIN_HOT_ROWS_SETTING
from txfeatures.plans.archive_sql import ROTATED_RECORDS
from txfeatures.plans.catalog import PLANS

# These plans have no single correct result. Other tests check that they stay within bounds.
PLANS_WITHOUT_SQL = {
    "approx_active_users",
    "approx_amount_quantiles",
    "approx_live_counterparts",
    "archive_preview",
    "scheduled_file_rotation",
    "unusual_transactions",
    "user_segments",
}


@pytest.fixture(scope="module", params=["stored", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "stored":
        yield str(data_root / "sf0.001")
        return
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    spark.conf.set(MIN_HOT_ROWS_SETTING, "2")
    yield write_tables(tmp_path_factory.mktemp(request.param), tables)
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture(scope="module")
def results(request, spark, data_root, data_dir, tmp_path_factory):
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in module_items)
    output_root = str(tmp_path_factory.mktemp("plans"))

    def run_plan(name):
        plan = partial(PLANS[name], spark, data_dir)
        if "every" in inspect.signature(plan).parameters:
            plan = partial(plan, every="3 seconds")
        if (
            data_dir.startswith(str(data_root))
            and "root" in inspect.signature(plan).parameters
        ):
            plan = partial(plan, root=output_root)
            plan()
        return plan().toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_plan, name) for name in plan_names}


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(name, results, data_dir):
    result = results[name].result()
    assert (get_reference_sql(name) is None) == (name in PLANS_WITHOUT_SQL)
    if name not in PLANS_WITHOUT_SQL:
        assert_matches_sql(result, get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", ["publish_transactions"])
def test_each_key_maps_to_one_of_four_partitions(name, results):
    result_pdf = results[name].result().to_pandas()
    assert result_pdf.partition_id.between(0, 3).all()
    assert (result_pdf.groupby("record_key").partition_id.nunique() == 1).all()


@pytest.mark.parametrize("name", ["resume_from_saved_offsets"])
def test_resumed_run_preserves_order_within_partitions(name, results):
    result_pdf = results[name].result().to_pandas().sort_values("record_offset")
    assert set(result_pdf.run_no) == ({1, 2} if len(result_pdf) else set())
    assert all(
        runs.is_monotonic_increasing
        for _, runs in result_pdf.groupby("partition_id").run_no
    )


@pytest.mark.parametrize("name", ["archive_compaction"])
def test_small_daily_partition_is_compacted_to_one_file(name, results):
    assert set(results[name].result()["output_files"].to_pylist()) <= {1}


@pytest.mark.parametrize("name", ["scheduled_file_rotation"])
def test_later_rotation_commits_trailing_record_of_each_partition(
    name, results, data_dir
):
    grouped_files = results[name].result().group_by(["rotation", "bucket"])
    totals = grouped_files.aggregate([("record_count", "sum")])
    totals = totals.rename_columns({"record_count_sum": "record_count"})
    assert_matches_sql(totals, ROTATED_RECORDS, data_dir)
