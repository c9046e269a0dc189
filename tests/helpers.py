"""Shared test utilities."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headword.folder import HadoopDirectory
from headword.plans.settings import BROADCAST_LIMIT_SETTING

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, avoiding the Python workers ``createDataFrame`` needs for a list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_corpus(spark: SparkSession, texts, lang: str = "en") -> DataFrame:
    """Build a DataFrame of texts in a single batch and language, with IDs starting at 0."""
    rows = [(text_id, 1, lang, text) for text_id, text in enumerate(texts)]
    return make_df(spark, rows, "text_id long, batch_id long, lang string, text string")


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = zip(*[column.to_pylist() for column in rows.toArrow().columns])
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    result: DataFrame, data_dir: Path, sql: str, *, may_be_empty: bool = False
) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert rows or may_be_empty
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert result.columns == columns
    assert (
        not actual - expected and not expected - actual
    ), f"unexpected {list(actual - expected)[:3]!r:.600}, missing {list(expected - actual)[:3]!r:.600}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when ``df`` was collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def list_files(directory: Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextmanager
def stopped_at_commit(location: Path, *, committed: bool = False):
    """Inject and expect a failure just before the next commit under ``location``, or just after if ``committed``."""
    create_file = HadoopDirectory.create_file

    def create_file_or_fail(directory, name, text=""):
        is_commit_marker = Path(directory.path).parent == Path(location) and Path(
            directory.path
        ).name.startswith("_")
        if committed or not is_commit_marker:
            create_file(directory, name, text)
        if is_commit_marker:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(HadoopDirectory, "create_file", create_file_or_fail)
        yield
