import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    # Names that the operators also use for columns of their own.
    T.StructField("key", T.StringType()), T.StructField("digest", T.StringType()),
])


@pytest.fixture()
def documents(spark):
    """Make a DataFrame of (id, text) rows, with two more columns."""
    return lambda rows: spark.createDataFrame([(i, text, "k", None) for i, text in rows], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_texts(data_root):
    """All texts of the smallest documents table and of the irregular one."""
    import duckdb

    files = [f"{data_root}/sf0.001/documents.parquet", f"{data_root}/odd/documents.parquet"]
    return [text for text, in duckdb.sql(f"SELECT text FROM read_parquet({files})").fetchall() if text is not None]
