"""Every job that has a SQL statement of the same result is compared with it, on the small
scale tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib
import pkgutil

import pytest

import tarmac.plans
from support import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


def _pairs():
    out = []
    for m in pkgutil.iter_modules(tarmac.plans.__path__):
        mod = importlib.import_module(f"tarmac.plans.{m.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append((m.name, attr[:-4].lower()))
    return sorted(out)


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, module, name, folder):
    mod = importlib.import_module(f"tarmac.plans.{module}")
    fn = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    path = data_dir(folder)
    df = fn(spark, path)
    cols, expected = rows_of_duck(duck(path), sql)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(rows_of_spark(df), expected, f"{name}@{folder}")
