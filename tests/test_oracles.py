"""Every job that has a DuckDB statement beside it must return the same rows."""

import importlib
import pathlib
import pkgutil

import pytest

import pitchside
from tests.compare import assert_matches_sql

PACKAGE_ROOT = pathlib.Path(pitchside.__file__).parent


def _discover():
    found = []
    for sql_path in sorted(PACKAGE_ROOT.rglob("*.sql")):
        rel = sql_path.parent.relative_to(PACKAGE_ROOT.parent)
        package = ".".join(rel.parts)
        job = None
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{package}.{info.name}")
            job = getattr(mod, f"{sql_path.stem}_job", None)
            if job is not None:
                break
        found.append(pytest.param(sql_path, job, id=sql_path.stem))
    return found


@pytest.mark.parametrize("sql_path,job", _discover())
def test_job_matches_sql(spark, sf001, sql_path, job):
    assert job is not None, f"no job for {sql_path.name}"
    assert_matches_sql(job(spark, sf001), sql_path.read_text(), sf001)


@pytest.mark.parametrize("sql_path,job", _discover())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, sql_path, job):
    assert_matches_sql(job(spark, odd_dir), sql_path.read_text(), odd_dir)
