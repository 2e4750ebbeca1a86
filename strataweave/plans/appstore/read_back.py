"""Apply a series of changes to the store and compute metrics for each committed version."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import Tables, union_all
from strataweave.operators.integrity import ForeignKey
from strataweave.plans.appstore.changes import (
    delete_developer,
    halve_prices,
    onboard_app,
)
from strataweave.plans.appstore.deliveries import append_reviews
from strataweave.plans.appstore.documents import nest_reviews
from strataweave.plans.appstore.lookups import author_reviews, premium_priced_apps
from strataweave.plans.appstore.store import (
    FOREIGN_KEYS,
    STORE_SCHEMAS,
    read_appended_rows,
    read_committed_tables,
    foreign_key_violations,
    load_store,
    open_store,
)
from strataweave.session import create_local_df, run_concurrently
from strataweave.sinks.layers import Layer, Version
from strataweave.sources.deliveries import Delivery

_METRIC_TYPES = {
    "stored_rows": "bigint",
    "price_sum": "double",
    "violations": "bigint",
    "premium_apps": "bigint",
    "author_reviews": "bigint",
    "documents": "bigint",
    "five_star_documents": "bigint",
}

# Metric values keyed by query name, then by metric name.
MetricResults = dict[str, dict[str, float]]


class MetricQuery(NamedTuple):
    """A query whose output columns are summed into metrics, using only the tables in `reads`.

    `additive` names a table whose rows contribute independently of each other, so appends to it
    can be processed incrementally.
    """

    summands: Callable[[Tables], DataFrame]
    reads: set[str]
    additive: str | None = None

    def ask(self, tables: Tables) -> DataFrame:
        return self.summands({name: tables[name] for name in self.reads})


def _count_metric(
    metric: str, query_fn: Callable[[Tables], DataFrame]
) -> Callable[[Tables], DataFrame]:
    return lambda tables: query_fn(tables).select(F.lit(1).alias(metric))


def _size(table: str) -> MetricQuery:
    return MetricQuery(
        _count_metric("stored_rows", itemgetter(table)), {table}, additive=table
    )


def _foreign_key_violations_query(key: ForeignKey) -> MetricQuery:
    violations = _count_metric(
        "violations", partial(foreign_key_violations, keys=[key])
    )
    return MetricQuery(violations, {key.table, key.parent}, additive=key.table)


def _finite_prices(tables: Tables) -> DataFrame:
    return (
        tables["pricing_plans"]
        .filter(F.abs("price") < math.inf)
        .selectExpr("price AS price_sum")
    )


def _document_metrics(tables: Tables) -> DataFrame:
    five_star_expr = "int(rating = 5) AS five_star_documents"
    return nest_reviews(tables).selectExpr("1 AS documents", five_star_expr)


METRIC_QUERIES = {
    **{table: _size(table) for table in STORE_SCHEMAS},
    "prices": MetricQuery(_finite_prices, {"pricing_plans"}),
    **{
        f"{key.table}_{key.column}": _foreign_key_violations_query(key)
        for key in FOREIGN_KEYS
    },
    "premium": MetricQuery(
        _count_metric("premium_apps", premium_priced_apps), {"apps", "pricing_plans"}
    ),
    "author": MetricQuery(
        _count_metric("author_reviews", author_reviews), {"apps", "reviews"}, "reviews"
    ),
    "documents": MetricQuery(_document_metrics, {"reviews"}),
}


def store_figures(asked: Mapping[str, Tables]) -> DataFrame:
    """Run each named query on its input tables and return one row with a metrics struct for each."""
    query_dfs = [METRIC_QUERIES[name].ask(tables) for name, tables in asked.items()]

    def build_metrics_struct(index: int) -> Column:
        def sum_metric(metric: str) -> Column:
            query_values = F.when(F.col("part") == index, F.col(metric))
            return F.zeroifnull(F.sum(query_values)).alias(metric)

        return F.struct(*map(sum_metric, query_dfs[index].columns))

    combined = union_all(
        df.withColumn("part", F.lit(index)) for index, df in enumerate(query_dfs)
    )
    return combined.agg(
        *(build_metrics_struct(index).alias(name) for index, name in enumerate(asked))
    )


def _compute_metric_updates(
    store: Layer, previous: Version | None, current: Version
) -> tuple[MetricResults, MetricResults]:
    """Return the recomputed metrics and the deltas to add to the previous version's metrics.

    A query is skipped if its input tables consist of the same files in both versions.
    """
    tables = read_committed_tables(store, current)
    changed = {
        name
        for name in tables
        if not previous or previous.parts(name) != current.parts(name)
    }
    appended = read_appended_rows(store, previous, current) if previous else {}
    full_refresh, incremental = {}, {}
    for name, query in METRIC_QUERIES.items():
        changed_inputs = query.reads & changed
        if changed_inputs == {query.additive} and query.additive in appended:
            incremental[name] = tables | appended
        elif changed_inputs:
            full_refresh[name] = tables
    results = (
        store_figures(full_refresh | incremental).first().asDict(recursive=True)
        if changed
        else {}
    )
    return {name: results[name] for name in full_refresh}, {
        name: results[name] for name in incremental
    }


def compute_metrics_by_version(
    store: Layer, version_numbers: Sequence[int]
) -> Iterator[tuple]:
    """Yield each committed version's 1-based position in the sequence, followed by its metrics."""
    versions = [None, *map(store.version, version_numbers)]
    steps = {
        str(position): pair for position, pair in enumerate(pairwise(versions), start=1)
    }
    updates = run_concurrently(
        store.spark,
        lambda step: _compute_metric_updates(store, *steps[step]),
        list(steps),
    )
    results: MetricResults = {}
    for position, (recomputed, deltas) in updates.items():
        results |= recomputed
        for name, delta in deltas.items():
            results[name] = {
                metric: results[name][metric] + delta[metric] for metric in delta
            }
        totals = [
            sum(result.get(metric, 0) for result in results.values())
            for metric in _METRIC_TYPES
        ]
        yield int(position), *totals


def app_store_read_back(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Commit a load, an insert, an update, a delete and an append, and query each version.

    The job is idempotent: each change is applied once per warehouse, so a resumed or repeated run
    returns the same metrics.
    """
    store = open_store(spark, data_dir, output_dir)
    versions = [
        load_store(store, "first load"),
        onboard_app(store).number,
        halve_prices(store).number,
        delete_developer(store, "first removal of a developer").number,
        append_reviews(
            store, Delivery(spark, delivery_dir or data_dir), "first review files"
        ),
    ]
    schema = ", ".join(["version_no int", *map(" ".join, _METRIC_TYPES.items())])
    return create_local_df(
        spark, list(compute_metrics_by_version(store, versions)), schema
    )
