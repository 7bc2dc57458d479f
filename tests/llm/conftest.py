import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def without_python(monkeypatch):
    """Fail if writing or collecting a DataFrame would run Python on the executors."""
    from pyspark.sql.classic.dataframe import DataFrame

    def assert_no_python_nodes(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("Python", "InArrow", "InPandas"))
        return df

    original_write = DataFrame.write
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: original_write.fget(assert_no_python_nodes(df))),
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: original_collect(assert_no_python_nodes(df))
    )
