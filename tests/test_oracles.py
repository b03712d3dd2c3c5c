"""Every job that has a DuckDB statement returns the same rows as that statement, on the small
scale and on the folder of odd rows (NULLs, repeated rows and repeated keys)."""

import importlib

import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir

PLAN_MODULES = ["usage", "engagement", "credits", "activity", "trends", "quality", "files",
                "approx", "maintenance", "costs"]


def _cases():
    cases = []
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"creditlens.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                cases.append(pytest.param(module, attr[:-4].lower(), attr, id=f"{module_name}.{attr[:-4].lower()}"))
    return cases


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", _cases())
def test_job_matches_statement(spark, module, job, sql, folder):
    d = data_dir(folder)
    rows = getattr(module, job)(spark, d).collect()
    assert_same_rows(rows, duckdb_rows(d, getattr(module, sql)))
