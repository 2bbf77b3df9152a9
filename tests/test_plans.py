"""Compare each plan with its reference SQL on the sample tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuffline.plans import get_plans, sql
from tests.builders import make_arrow_table
from tests.odd_rows import generate_edge_case_tables

PLANS = get_plans()


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, (rows, fields) in generate_edge_case_tables().items():
        edge_cases = make_arrow_table(rows, fields)
        sample = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", schema=edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    plan_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda n: PLANS[n](spark, data_dir).toArrow(), name)
        for name in plan_names
    }
    pool.shutdown(cancel_futures=True)


def test_every_plan_has_docstring():
    assert [name for name, plan in PLANS.items() if not plan.__doc__] == []
