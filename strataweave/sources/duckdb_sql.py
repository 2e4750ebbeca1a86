"""DuckDB reference implementation of the delimited formats, for testing the jobs that load them.

Like all reference SQL, it is independent of the code under test, so it exposes incorrect constants.
"""

_FIELDS_BY_FEED = {
    "title_basics": """tconst title_type primary_title original_title is_adult:bigint
        start_year:bigint end_year:bigint runtime_minutes genres""",
    "title_akas": """title_id ordering:bigint title region_code language_code aka_types
        aka_attributes is_original_title:bigint""",
    "title_ratings": "tconst average_rating:double num_votes:bigint",
    "title_principals": "tconst ordering:bigint nconst category job characters",
    "name_basics": "nconst primary_name birth_year death_year primary_profession known_for_titles",
    "title_crew": "tconst directors writers",
    "title_episode": "tconst parent_tconst season_number:bigint episode_number:bigint",
    "movies": """release_year:bigint title director cast_names genre release_month release_date
        top_gross:double""",
    "actors": "performer_name height_cm:bigint",
    "actresses": "performer_name height_cm:bigint debut_role",
    "apps": "id url title developer developer_link icon rating:double reviews_count:bigint",
    "reviews": "app_id author rating:bigint posted_at:date",
}
DELIMITED_FEEDS = tuple(_FIELDS_BY_FEED)
TAB_FEEDS = DELIMITED_FEEDS[:7]
REGIONAL_FEEDS = DELIMITED_FEEDS[7:10]

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def get_feed_column_types(feed: str) -> dict[str, str]:
    """Return the feed's column names mapped to their types, in schema order."""
    fields = (field.partition(":") for field in _FIELDS_BY_FEED[feed].split())
    return {name: dtype or "string" for name, _, dtype in fields}


def line_values_sql(feed: str) -> str:
    """Build an expression that parses a line into a list of values, or null on malformed quotes."""
    if feed in TAB_FEEDS:
        return r"[nullif(field, '\N') FOR field IN string_split(line, chr(9))]"
    return f"""
        CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END"""


def type_check_sql(value: str, dtype: str) -> str:
    """Build a predicate that checks whether a non-null string is a valid `dtype`."""
    return {
        "string": "true",
        "bigint": f"regexp_full_match({value}, '-?[0-9]{{1,18}}')",
        "double": f"regexp_full_match({value}, '-?[0-9]{{1,18}}([.][0-9]+)?')",
        "date": f"""(regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND coalesce(try_cast({value} AS DATE) >= DATE '0001-01-01', false))""",
    }[dtype]


def data_lines(feed: str) -> str:
    """Build a subquery of data lines with their values `f`, first `malformed` field and `reason`."""
    type_checks = " ".join(
        f"WHEN f[{position}] IS NOT NULL AND NOT {type_check_sql(f'f[{position}]', dtype)} THEN {position}"
        for position, dtype in enumerate(get_feed_column_types(feed).values(), start=1)
    )
    invalid_field_count = f"len(f) {'>' if feed in TAB_FEEDS else '<>'} {len(get_feed_column_types(feed))}"
    return f"""(
        SELECT *, CASE {type_checks} END AS malformed,
               CASE WHEN f IS NULL THEN 'quoting' WHEN {invalid_field_count} THEN 'field_count'
                    WHEN malformed IS NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, {line_values_sql(feed)} AS f FROM dump_lines
              WHERE feed = '{feed}' AND line_no > 1 AND line <> ''))"""


def typed_columns_sql(feed: str) -> str:
    """Build a select list that casts the values in `f` to the feed's columns."""
    return ", ".join(
        f"try_cast(f[{position}] AS {dtype}) AS {name}"
        for position, (name, dtype) in enumerate(
            get_feed_column_types(feed).items(), start=1
        )
    )


def loaded_rows(feed: str) -> str:
    """Build a subquery of valid, typed rows from the feed's files within the bad-line threshold."""
    return f"""(
        SELECT line_id, {typed_columns_sql(feed)} FROM {data_lines(feed)}
        QUALIFY count(reason) OVER (PARTITION BY file_name) <= 10000 AND reason IS NULL)"""
