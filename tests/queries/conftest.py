import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import made_up_tables
from tests.support import to_pandas

CONCURRENT_QUERIES = 5


@pytest.fixture(scope="package")
def folder_for(request, tmp_path_factory):
    """Return a resolver for a test module's data directory: ``--tables``, then its ``TABLES``, then synthetic data."""

    @cache
    def get_synthetic_data_dir():
        output_dir = tmp_path_factory.mktemp("made-up")
        made_up_tables.write_all_tables(output_dir)
        return output_dir

    def resolve_data_dir(module):
        dataset = request.config.getoption("--tables") or getattr(
            module, "TABLES", "made-up"
        )
        return (
            get_synthetic_data_dir()
            if dataset == "made-up"
            else Path(os.environ["TEST_DATA_DIR"]) / dataset
        )

    return resolve_data_dir


@pytest.fixture(scope="package")
def running_queries(request, spark, folder_for):
    """Run the queries of all selected tests concurrently, since small queries mostly wait on Spark's scheduler."""

    def run_query(query, input_dir):
        return query(spark, str(input_dir)).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {
        test: pool.submit(
            run_query, test.callspec.params["query"], folder_for(test.module)
        )
        for test in request.session.items
        if "running_queries" in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, folder_for):
    return folder_for(request.module)


@pytest.fixture
def arrow_result(request, query, running_queries):
    return running_queries[request.node].result()


@pytest.fixture
def result(arrow_result):
    """Return a function that converts the test's query result to pandas, sorted by the given columns."""
    return lambda *sort_columns: to_pandas(arrow_result, *sort_columns)


@pytest.fixture
def table(data_dir):
    """Return a function that reads a table into pandas, sorted by key, with null and non-finite numbers as NaN.

    Rows with a missing value in any of the ``complete`` columns are dropped.
    """

    def read_table(name, complete=()):
        pdf = pd.read_parquet(data_dir / f"{name}.parquet")
        float_columns = pdf.select_dtypes(float).columns
        pdf[float_columns] = pdf[float_columns].where(np.isfinite(pdf[float_columns]))
        return pdf.dropna(subset=list(complete)).sort_values(
            pdf.columns[0], kind="stable", ignore_index=True
        )

    return read_table
