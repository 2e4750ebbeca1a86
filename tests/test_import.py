"""Test JDBC imports using Derby, which ships with Spark and runs in memory in the test JVM."""

import os
from datetime import datetime

import pytest

from strataweave.cli import main
from strataweave.session import create_local_df
from tests.support import settings

JDBC_URL = "jdbc:derby:memory:shop"
SCHEMA = "id bigint, `Full Name` string, paid double, seen timestamp_ntz"
ROWS = [
    (1, " Ána ", 0.1, datetime(2020, 3, 8, 2, 30, 0, 123_456)),
    (1, "", None, None),
    (None, None, None, None),
    (10**12, "long" * 20_000, -1e300, datetime(1969, 12, 31, 23, 59, 59)),
    *((number, "n", 0.0, datetime(2001, 1, 1)) for number in range(2, 30)),
]


@pytest.fixture(scope="module", autouse=True)
def shop(spark):
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    create_local_df(spark, ROWS, SCHEMA).write.jdbc(f"{JDBC_URL};create=true", "people")
    create_local_df(spark, [], "note string").write.jdbc(JDBC_URL, "notes")


def test_import_database_from_cli(warehouse, output_dir, tmp_path):
    properties_file = tmp_path / "shop.properties"
    properties_file.write_text("fetchsize = 5\n")
    options = ["--output-dir", output_dir, "--properties-file", str(properties_file)]
    main(["import_database", JDBC_URL, "people", "notes", *options])
    assert warehouse.layer("imported").current.report == {
        "rows": {"people": 32, "notes": 0}
    }
