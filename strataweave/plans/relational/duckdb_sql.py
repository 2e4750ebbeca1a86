"""Naive DuckDB reference queries used to test the relational jobs."""

EDITED_ORDERS = """
    WITH kept AS (FROM orders WHERE o_orderpriority IS DISTINCT FROM '5-LOW')
    SELECT * REPLACE (
        if(o_orderstatus = 'P', TIMESTAMP '2020-09-09 07:46:05', o_orderdate) AS o_orderdate)
    FROM kept
    UNION ALL
    SELECT -7, NULL, 'O', NULL, TIMESTAMP '2006-02-15 05:02:19', NULL
    WHERE NOT EXISTS (FROM kept WHERE o_orderkey = -7)"""

CUSTOMERS_BY_NATION = """
    SELECT n_nationkey AS nation_key, n_name AS nation, r_name AS region,
           c_custkey AS customer_key, c_name AS customer
    FROM customer RIGHT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey"""
