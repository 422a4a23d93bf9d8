import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLE_NAMES = ["landed_events", "topic_messages", "shop_users", "product_catalog",
               "catalog_snapshots", "profile_writes", "country_lookup"]


def data_dir(name: str) -> str:
    """A folder of the test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import build_session
    session = build_session("tillroll-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the tables of a folder registered as views."""
    import duckdb
    conns = {}

    def connect(folder: str):
        if folder not in conns:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in TABLE_NAMES:
                path = os.path.join(folder, f"{name}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            conns[folder] = con
        return conns[folder]

    yield connect
    for con in conns.values():
        con.close()
