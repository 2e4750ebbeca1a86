"""DML and joins on the customer, nation, region and orders tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.changes import ChangeSet
from strataweave.operators.joins import lookup_join
from strataweave.sinks.commits import commit_changes
from strataweave.sinks.layers import Warehouse
from strataweave.sources.tables import read_table


def _add_order_cleanup(changes: ChangeSet) -> None:
    new_order = {
        "o_orderkey": "-7",
        "o_orderstatus": "O",
        "o_orderdate": "2006-02-15 05:02:19",
    }
    changes.delete("orders", F.col("o_orderpriority") == "5-LOW")
    changes.insert("orders", [new_order], unless_taken="o_orderkey")
    changes.update(
        "orders", {"o_orderdate": "2020-09-09 07:46:05"}, F.col("o_orderstatus") == "P"
    )


def edit_table_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete, insert and then update orders using string values, and return the updated table.

    The `sales` layer's report records the number of rows affected by each statement.
    """
    source_tables = {"orders": read_table(spark, data_dir, "orders")}
    layer = Warehouse(spark, output_dir).layer("sales", source_tables)
    return commit_changes(layer, "tidy orders", _add_order_cleanup).after["orders"]


def customers_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each nation with its region and customers. Nations without customers appear once."""
    regions = read_table(spark, data_dir, "region").selectExpr(
        "r_regionkey AS region_key", "r_name AS region"
    )
    nations = read_table(spark, data_dir, "nation").selectExpr(
        "n_nationkey AS nation_key", "n_name AS nation", "n_regionkey AS region_key"
    )
    customers = read_table(spark, data_dir, "customer").selectExpr(
        "c_nationkey AS nation_key", "c_custkey AS customer_key", "c_name AS customer"
    )
    nation_regions = nations.join(regions, "region_key", "left")
    # A right outer join cannot broadcast the nations, and would shuffle customers on very few keys.
    unmatched_nations = nation_regions.join(
        customers.select("nation_key").distinct(), "nation_key", "anti"
    )
    return (
        lookup_join(customers, nation_regions, "nation_key")
        .unionByName(unmatched_nations, allowMissingColumns=True)
        .select("nation_key", "nation", "region", "customer_key", "customer")
    )
