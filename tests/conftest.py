import os

import duckdb
import pytest

from cohortscope.session import build_session, ensure_checkpoint_dir

TABLES = (
    "domain_defs", "variable_dict", "field_defs", "facet_defs", "studies", "study_values",
    "facts", "upload_files", "sheet_rows", "count_rows",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(name: str) -> duckdb.DuckDBPyConnection:
        if name not in cache:
            cache[name] = duck_for(data_dir(name))
        return cache[name]

    return get
