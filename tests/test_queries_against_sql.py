"""Check that every query with a reference SQL statement matches its results, on typical and edge-case data."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from shelfindex import Panel, plans
from shelfindex.plans.statements import SQL_FOLDER, statement
from tests.comparing import assert_matches_sql

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and (SQL_FOLDER / f"{name}.sql").exists()
}


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Yield a future per selected comparison. They run concurrently because one small query leaves most cores idle."""

    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), statement(name), data_dir)

    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Cache Panel.open so the queries share cleaned prices, as they would when a user reuses one panel.
        patch.setattr(Panel, "open", cache(Panel.open))
        yield {
            name: pool.submit(check_query, name)
            for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
