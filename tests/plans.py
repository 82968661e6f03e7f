"""Inspect the physical plan at every checkpoint and write, since a result's plan only covers the steps after the last one."""

import re

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

CROSS_JOIN_PATTERN = "CartesianProduct|NestedLoopJoin"
PYTHON_UDF_PATTERN = "EvalPython|InArrow|InPandas"


class PlanLog:
    def __init__(self, monkeypatch):
        self._plans = []
        self._watch(monkeypatch, DataFrame, "checkpoint", lambda df: df)
        for method in ("parquet", "text", "csv"):
            self._watch(monkeypatch, DataFrameWriter, method, lambda writer: writer._df)

    def add(self, df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        if re.search(f"{CROSS_JOIN_PATTERN}|{PYTHON_UDF_PATTERN}", plan):
            self._plans.append(plan)

    def with_cross_joins(self, *result_dfs):
        return self._matching(CROSS_JOIN_PATTERN, result_dfs)

    def with_row_udfs(self, *result_dfs):
        return self._matching("BatchEvalPython", result_dfs)

    def with_python(self, *result_dfs):
        return self._matching(PYTHON_UDF_PATTERN, result_dfs)

    def _matching(self, operator_pattern, result_dfs):
        for df in result_dfs:
            self.add(df)
        return [plan for plan in self._plans if re.search(operator_pattern, plan)]

    def _watch(self, monkeypatch, target_class, method_name, get_df):
        original = getattr(target_class, method_name)

        def wrapper(instance, *args, **kwargs):
            self.add(get_df(instance))
            return original(instance, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)
