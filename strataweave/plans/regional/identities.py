"""Entity resolution between regional performers and people in the film catalog.

Candidates come from the first rule that yields a match: the exact name, then the normalized name
(`folded`, which ignores case, accents, spacing and punctuation), then a normalized name within one
edit. Candidates are then scored on their credits, professions, and birth and death years.

Names with the same blocking key share one candidate lookup, so each person is paired with only a
few blocks, however many duplicate names there are on either side.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strataweave.functions.text import normalize_name
from strataweave.functions.typed_text import integer_or_null
from strataweave.operators.census import union_all
from strataweave.operators.joins import lookup_join
from strataweave.operators.spelling import find_single_edit_pairs
from strataweave.plans.films.splits import SPLITS
from strataweave.plans.regional.performers import UNKNOWN, explode_movie_credits
from strataweave.sinks.scratch import Scratch, materialize
from strataweave.sources.tables import read_table, select_sheet

# Match feature weights, in log odds.
SHARED_TITLE_WEIGHT = 4.0
SAME_PROFESSION_WEIGHT = 1.5
LOG2_ACTING_CREDITS_WEIGHT = 0.35
OUTSIDE_LIFETIME_WEIGHT = -2.0
# Log odds that a name one edit away from a catalog name belongs to no one in the catalog. In a
# short name, a single edit is more likely to indicate a different person than a typo.
NO_MATCH_BASE_LOG_ODDS = 4.5
NO_MATCH_NAME_LENGTH_WEIGHT = -1.0

CONFIDENCE_THRESHOLD = 0.6

BLOCKING_KEYS = ["sheet", "name_match", "spelling"]


def _with_blocking_keys(performers: DataFrame, people: DataFrame) -> DataFrame:
    """Add each performer's blocking keys: the `name_match` rule and the `spelling` to look up."""
    exact_names = people.selectExpr(
        "primary_name AS performer_name", "true AS exact"
    ).distinct()
    normalized_names = people.selectExpr("folded", "true AS near").distinct()
    flagged = performers.join(exact_names, "performer_name", "left")
    name_match = (
        F.when(F.col("exact"), "exact").when(F.col("near"), "folded").otherwise("typo")
    )
    spelling = F.when(F.col("exact"), F.col("performer_name")).otherwise(
        F.col("folded")
    )
    return lookup_join(
        flagged, normalized_names, "folded", "left", keys_like=performers
    ).select(
        *performers.columns, name_match.alias("name_match"), spelling.alias("spelling")
    )


def _find_candidates(
    performers: DataFrame, people: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per block and candidate. `folded` is the performer's normalized name."""
    blocks = (
        performers.select(*BLOCKING_KEYS, "folded")
        .filter(F.isnotnull("folded"))
        .distinct()
    )
    is_typo = F.col("name_match") == "typo"
    typo_blocks = blocks.filter(is_typo)
    catalog_names = people.withColumnRenamed("folded", "wanted")
    edit_pairs = find_single_edit_pairs(
        typo_blocks, "folded", catalog_names, "wanted", scratch
    )
    corrected = typo_blocks.join(edit_pairs, "folded")
    direct = blocks.filter(~is_typo).withColumn("wanted", F.col("spelling"))
    lookups = union_all([direct, corrected]).withColumn(
        "verbatim", F.col("name_match") == "exact"
    )

    # Unpivot so that each person can match on either the exact or the normalized name.
    name_variants = F.stack(
        F.lit(2), F.lit(True), "primary_name", F.lit(False), "folded"
    )
    people_by_name = people.select("*", name_variants.alias("verbatim", "wanted")).drop(
        "folded"
    )
    return lookup_join(people_by_name, lookups, ["verbatim", "wanted"]).drop(
        "verbatim", "wanted"
    )


def _extract_regional_credits(regional: DataFrame) -> DataFrame:
    """Return the normalized name (`folded`), title (`work`) and year of movie and debut credits."""
    credits = explode_movie_credits(select_sheet(regional, "movies"))
    debuts = select_sheet(regional, "actresses").selectExpr(
        "performer_name AS person_name", "debut_role AS title"
    )
    return union_all([credits, debuts]).select(
        normalize_name("person_name").alias("folded"),
        normalize_name("title").alias("work"),
        "release_year",
    )


def _with_match_features(
    candidates: DataFrame,
    regional_credits: DataFrame,
    credits: DataFrame,
    titles: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Add `shared_titles`, `acting_credits`, and the performer's regional release year range."""
    pairs = candidates.select("nconst", "folded").distinct()
    candidate_credits = lookup_join(
        credits.select("nconst", "tconst", "category"), pairs, "nconst"
    )
    normalized_titles = titles.select(
        "tconst", normalize_name("primary_title").alias("work")
    )
    candidate_credits = scratch.materialize(
        lookup_join(
            candidate_credits, normalized_titles, "tconst", "left", keys_like=credits
        )
    )
    regional_titles = (
        regional_credits.select("folded", "work")
        .distinct()
        .withColumn("shared", F.col("work"))
    )
    credit_counts = (
        lookup_join(candidate_credits, regional_titles, ["folded", "work"], "left")
        .groupBy("nconst", "folded")
        .agg(
            F.count_distinct("shared").alias("shared_titles"),
            F.count_if(F.col("category").isin("actor", "actress")).alias(
                "acting_credits"
            ),
        )
    )
    year_ranges = regional_credits.groupBy("folded").agg(
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )
    features = lookup_join(candidates, year_ranges, "folded", "left")
    features = features.join(credit_counts, ["nconst", "folded"], "left")
    return features.fillna(0, ["shared_titles", "acting_credits"])


def _match_log_odds() -> Column:
    profession = F.when(F.col("sheet") == "actors", "actor").otherwise("actress")
    has_profession = F.array_contains(SPLITS["professions"].items(), profession)
    born_later = integer_or_null(F.col("birth_year")) > F.col("last_year")
    died_earlier = integer_or_null(F.col("death_year")) < F.col("first_year")
    return (
        SHARED_TITLE_WEIGHT * F.col("shared_titles")
        + LOG2_ACTING_CREDITS_WEIGHT * F.log2(F.col("acting_credits") + 1)
        + F.when(has_profession, SAME_PROFESSION_WEIGHT).otherwise(0.0)
        + F.when(born_later | died_earlier, OUTSIDE_LIFETIME_WEIGHT).otherwise(0.0)
    )


def _select_best_matches(features: DataFrame) -> DataFrame:
    """Return the top-scoring `person` and `confidence` per block, unless a non-match is likelier.

    Odds are computed relative to the best candidate's so that large scores cannot overflow.
    """
    person = F.struct("nconst", "primary_name", "shared_titles")
    score_groups = features.groupBy(
        *BLOCKING_KEYS, _match_log_odds().alias("log_odds")
    ).agg(F.min(person).alias("person"), F.count("*").alias("candidates"))
    best = F.col("best")
    with_best = score_groups.withColumn(
        "best", F.max("log_odds").over(Window.partitionBy(*BLOCKING_KEYS))
    )
    block_totals = with_best.groupBy(*BLOCKING_KEYS, "best").agg(
        F.max_by("person", "log_odds").alias("person"),
        F.sum("candidates").alias("candidates"),
        F.sum(F.col("candidates") * F.exp(F.col("log_odds") - best)).alias("odds"),
    )
    length_odds = F.exp(
        NO_MATCH_BASE_LOG_ODDS
        + NO_MATCH_NAME_LENGTH_WEIGHT * F.length("spelling")
        - best
    )
    no_match_odds = F.when(F.col("name_match") == "typo", length_odds).otherwise(0.0)
    confidence = F.round(1 / (F.col("odds") + no_match_odds), 4).alias("confidence")
    matches = block_totals.filter(no_match_odds <= F.col("odds"))
    return matches.select(*BLOCKING_KEYS, "person", "candidates", confidence)


def resolve_identities(
    regional: DataFrame, people: DataFrame, credits: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return one row per `sheet` and `performer_name` with the best-matching catalog person."""
    people = people.drop("known_for_titles").withColumn(
        "folded", normalize_name("primary_name")
    )
    performers = (
        regional.filter(
            F.col("sheet").isin("actors", "actresses") & F.isnotnull("performer_name")
        )
        .select("sheet", "performer_name")
        .distinct()
        .withColumn(
            "folded", F.nullif(normalize_name("performer_name"), F.lit(UNKNOWN))
        )
    )
    status = (
        F.when(F.isnull("person"), "unmatched")
        .when(F.col("confidence") >= CONFIDENCE_THRESHOLD, "matched")
        .otherwise("ambiguous")
    )
    with Scratch(regional.sparkSession) as scratch:
        people = scratch.materialize(people)
        performers = scratch.materialize(
            _with_blocking_keys(scratch.materialize(performers), people)
        )
        candidates = scratch.materialize(_find_candidates(performers, people, scratch))
        features = _with_match_features(
            candidates, _extract_regional_credits(regional), credits, titles, scratch
        )
        resolved = lookup_join(
            performers, _select_best_matches(features), BLOCKING_KEYS, "left"
        ).select(
            *("sheet", "performer_name", "person.nconst", "person.primary_name"),
            status.alias("status"),
            F.when(F.isnotnull("person"), F.col("name_match")).alias("name_match"),
            F.zeroifnull("candidates").alias("candidates"),
            *("person.shared_titles", "confidence"),
        )
        return materialize(resolved)


def resolve_performer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each regional performer to a catalog person, handling typos and duplicate names.

    `name_match` is 'exact', 'folded' or 'typo'. `confidence` is the selected person's share of the
    total odds of all `candidates`; below the threshold, `status` is 'ambiguous' rather than
    'matched'. A performer without candidates is 'unmatched'.
    """
    table_names = ("regional_cinema", "name_basics", "title_principals", "title_basics")
    return resolve_identities(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
