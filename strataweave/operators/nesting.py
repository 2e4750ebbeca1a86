"""Nest child rows into parent documents as ordered arrays, and search those arrays.

A document is a single row that contains its complete arrays. If a parent has more children than a
row or a reader can handle, store the arrays as pages instead; each page is built by its own task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.joins import lookup_join
from strataweave.operators.sequences import number_within_key


@dataclass(frozen=True)
class Embedding:
    """Defines an array column `name` with one `element` per child row, in ascending `sequence`.

    The element is a struct for an array of records, or a plain column for an array of values.
    If the children come from a join, set `keys_like` to the pre-join rows, as in `lookup_join`.
    """

    name: str
    children: DataFrame
    parent_key: str
    sequence: str
    element: Column
    keys_like: DataFrame | None = None

    def elements(self, parents_df: DataFrame, key: str) -> DataFrame:
        """Return the elements keyed by the parents' unique `key`, excluding orphaned children."""
        elements_df = self.children.filter(F.isnotnull(self.parent_key)).select(
            F.col(self.parent_key).alias(key),
            F.col(self.sequence).alias("_sequence"),
            self.element.alias("_element"),
        )
        keys_df = (self.keys_like or self.children).select(
            F.col(self.parent_key).alias(key)
        )
        return lookup_join(
            elements_df, parents_df.select(key), key, "semi", keys_like=keys_df
        )

    def gathered(self) -> Column:
        """Return the aggregate expression that collects elements into an ordered array."""
        pairs = F.collect_list(F.struct("_sequence", "_element"))
        return F.sort_array(pairs)["_element"].alias(self.name)


def embed(parents_df: DataFrame, key: str, *embeddings: Embedding) -> DataFrame:
    """Add an array column per embedding to the parents, whose `key` must be unique.

    The array is null for a parent without children. Each array is aggregated before it is joined,
    which avoids join fan-out between embeddings.
    """
    documents_df = parents_df
    for embedding in embeddings:
        arrays_df = (
            embedding.elements(parents_df, key).groupBy(key).agg(embedding.gathered())
        )
        documents_df = documents_df.join(arrays_df, key, "left")
    return documents_df


def paginate_embedding(
    parents_df: DataFrame, key: str, embedding: Embedding, page_size: int
) -> DataFrame:
    """Return one row per `key` and 1-based `page`, with an array of up to `page_size` elements."""
    if page_size < 1:
        raise ValueError("a page must hold at least one element")
    numbered_df = number_within_key(
        embedding.elements(parents_df, key), key, "_sequence"
    )
    page = F.ceil(F.col("position") / page_size).alias("page")
    return numbered_df.groupBy(key, page).agg(embedding.gathered())


@dataclass(frozen=True)
class EmbeddedSearch:
    """A search for documents whose array column `field` has an element satisfying `matches`.

    `where` is an optional additional filter on the document itself.
    """

    field: str
    matches: Callable[[Column], Column]
    where: Column | None = None

    def outcome(self) -> list[Column]:
        """Return a document's `match_count` and the 1-based `first_position` of a match."""
        document_filter = F.lit(True) if self.where is None else self.where
        count = F.when(
            document_filter, F.array_size(F.filter(self.field, self.matches))
        ).cast("long")
        first_match = F.array_position(F.transform(self.field, self.matches), True)
        return [
            count.alias("match_count"),
            F.when(count > 0, first_match).alias("first_position"),
        ]


def search_embedded(
    documents_df: DataFrame, searches: Mapping[str, EmbeddedSearch], *fields: str
) -> DataFrame:
    """Return one row per `search_name` and matching document, with the document's `fields`.

    All searches share a single scan, and the embedded arrays are never exploded.
    """
    search_results = (
        F.struct(F.lit(name).alias("search_name"), *search.outcome())
        for name, search in searches.items()
    )
    matches_df = documents_df.select(
        *fields, F.inline(F.array(*search_results))
    ).filter("match_count > 0")
    return matches_df.select("search_name", *fields, "match_count", "first_position")
