import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture
def without_python_tasks(monkeypatch):
    """Fail if any plan that is checkpointed or collected would run Python on the executors."""

    def with_plan_check(action):
        def wrapper(df, *args):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("EvalPython|InArrow|InPandas", plan)
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
