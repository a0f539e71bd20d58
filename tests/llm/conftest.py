import pytest

SCHEMA = "doc_id long, text string, lang string, source string, taken string, row_key int"


@pytest.fixture(scope="session")
def docs(spark):
    """Make documents from (doc_id, text) or longer rows; the last two columns clash with names that operators use."""
    def make(*rows):
        return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), "kept", 7) for r in rows], SCHEMA)
    return make


@pytest.fixture
def folder(spark):
    from sylvan.sources.workspace import new_run_dir
    return new_run_dir(spark, "test")
