import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headword.llm import frames

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "given id doc variant spans repeated_spans size block bucket row key group draw weight rules copies targets "
    "source_size shard slot position identity score features probability host rule vector leaf high count stays "
    "coded ids n_tokens held_out folded component_id _salt"
).split()


@pytest.fixture
def few_tasks(monkeypatch):
    """Cap tasks at the shuffle partition count so that each handles several parts, as on a very large corpus."""
    monkeypatch.setattr(frames, "MAX_TASKS", 1)


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory):
    """Write the smallest sample tables with injected null and empty values and conflicting column names."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "embeddings"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        rows = table.to_pylist()
        for index, column in enumerate(table.column_names[1:] * 2):
            rows[20 * index][column] = None
        if name == "documents":
            rows[1]["text"] = ""
        table = pa.Table.from_pylist(rows, table.schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("theirs", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(corpus_dir, tmp_path_factory):
    """Write empty tables with the same schemas as those in ``corpus_dir``."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in corpus_dir.iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return data_dir
