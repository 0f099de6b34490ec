import os

import pytest

from meterworks.session import build_session

TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
    "embeddings", "meter_events", "accounts", "account_changes", "price_book", "outages",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                p = os.path.join(folder, f"{t}.parquet")
                if os.path.exists(p):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
            cons[folder] = con
        return cons[folder]

    return get
