"""A local Spark session for the corpus jobs' tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("corpus")
    session = (
        SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", f"{scratch}/shared").config("spark.sql.warehouse.dir", f"{scratch}/warehouse").getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from texts; the extra columns have names that the jobs use themselves."""

    def make(texts: list[str | None], **columns: list) -> DataFrame:
        names = ["doc_id", "text", *columns, "score", "rank", "node", "kept"]
        rows = [(i, t, *(c[i] for c in columns.values()), "x", "x", "x", None) for i, t in enumerate(texts)]
        kinds = ["doc_id long", "text string", *(f"{c} string" for c in columns), "score string", "rank string", "node string", "kept string"]
        assert len(names) == len(kinds)
        return spark.createDataFrame(rows, ", ".join(kinds))

    return make
