"""Test file ingestion. All input lines, including the malformed ones, are synthetic."""

import csv
import gzip
from itertools import groupby

from strataweave.cli import main
from strataweave.plans import appstore, films, regional
from strataweave.plans.appstore.store import import_store_files, read_store_tables
from strataweave.plans.films import duckdb_sql as films_sql
from strataweave.plans.handover import export_stored_tables
from strataweave.sources.deliveries import Delivery
from strataweave.sources.duckdb_sql import loaded_rows
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    build_line_records,
    run_sql,
    settings,
    stopped_before_publishing,
    write_tables,
)


def test_tsv_load_preserves_quotes_empty_fields_and_short_lines(
    spark, tmp_path, warehouse
):
    lines = ["any header", 'tt1\t"open\t', "\\N\t\\N\t \\N", "tt3", "", "tt4\ta\tb\t"]
    input_dir = write_tables(
        tmp_path, dump_lines=build_line_records({"title_crew-0.tsv": lines})
    )
    loaded_df = films.load_crew_by_position(spark, input_dir, warehouse.location)
    expected = [
        (2, "tt1", '"open', ""),
        (3, None, None, " \\N"),
        (4, "tt3", None, None),
    ]
    assert_same_rows(loaded_df, expected)
    quarantine_df = warehouse.layer("staging").table("quarantine")
    assert_same_rows(
        quarantine_df.select("line", "reason"), [("tt4\ta\tb\t", "field_count")]
    )


def test_csv_load_unquotes_fields_and_quarantines_malformed_lines(
    spark, tmp_path, warehouse
):
    long_name = 'a""b,' * 100_000
    valid = ['"Vel, ""Ana""","180"', '"",', f'"{long_name}",1']
    malformed = {
        '"open,1': "quoting",
        'a"b,1': "quoting",
        "a": "field_count",
        "a,1.5": "bad_value",
    }
    input_dir = write_tables(
        tmp_path,
        dump_lines=build_line_records({"actors-0.csv": ["header", *valid, *malformed]}),
    )
    films.load_regional_csv(spark, input_dir, warehouse.location)
    staging = warehouse.layer("staging")
    assert_same_rows(
        staging.table("actors").select("performer_name", "height_cm"),
        [('Vel, "Ana"', 180), (None, None), (long_name.replace('""', '"'), 1)],
    )
    assert_same_rows(
        staging.table("quarantine").select("line", "reason"), malformed.items()
    )


def test_bad_line_threshold_applies_per_file(spark, tmp_path, warehouse):
    def make_rating_lines(title_id, bad_line_count):
        return ["header", f"{title_id}\t7.5\t9", *["tt0\t7,5\t9"] * bad_line_count]

    files = {
        "title_ratings-0.tsv": make_rating_lines("tt1", 10_000),
        "title_ratings-1.tsv": make_rating_lines("tt2", 10_001),
    }
    report_df = films.stage_film_dumps(
        spark,
        write_tables(tmp_path, dump_lines=build_line_records(files)),
        warehouse.location,
    )
    file_status_df = report_df.select("bad_lines", "accepted", "loaded_rows")
    assert_same_rows(file_status_df, [(10_000, True, 1), (10_001, False, 0)])
    staging = warehouse.layer("staging")
    assert_same_rows(staging.table("title_ratings").select("tconst"), [("tt1",)])
    assert staging.table("quarantine").count() == 20_001
    assert staging.current.report == {"refused_files": 1}


def test_line_numbers_are_consecutive_across_file_splits(spark, scratch, tmp_path):
    files = {
        "actors-0.csv": [f"é {number}" if number % 9 else "" for number in range(400)],
        "actors-1.csv.gz": ["a\rb", "c"],
        "title_crew-0.tsv": ["x\t", "y"],
    }
    (tmp_path / "actors-0.csv").write_bytes("\n".join(files["actors-0.csv"]).encode())
    (tmp_path / "actors-1.csv.gz").write_bytes(gzip.compress(b"a\rb\nc\n"))
    (tmp_path / "title_crew-0.tsv").write_bytes(b"\xef\xbb\xbfx\t\r\ny\r\n")
    (tmp_path / "notes.md").write_text("not part of the delivery")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        lines_df = Delivery(spark, str(tmp_path)).lines(
            ["actors", "title_crew"], scratch
        )
    expected = build_line_records(files)
    assert_same_rows(lines_df.select(*expected[0]), expected)


def test_directory_load_matches_dump_lines_table_load(spark, sample_dir, tmp_path):
    lines = run_sql(
        sample_dir, "FROM dump_lines ORDER BY file_name, line_no"
    ).to_pylist()
    for name, file_lines in groupby(lines, lambda line: line["file_name"]):
        (tmp_path / name).write_bytes(
            "".join(f"{line['line']}\n" for line in file_lines).encode()
        )
    report_df = films.stage_film_dumps(spark, str(tmp_path))
    assert_matches_sql(report_df, sample_dir, films_sql.STAGED_FILES)


def test_each_file_is_loaded_once_or_logged_as_skipped(spark, tmp_path, warehouse):
    def load_crew():
        return films.load_crew_by_position(
            spark, str(input_dir), warehouse.location
        ).collect()

    file_names = [
        "title_crew-2.tsv",
        "title_crew_3.tsv",
        "title_crew-4.txt",
        "title_crew-5.TSV",
    ]
    file_names += ["title.crew.tsv", "May/title_crew-[a] 5%+é.tsv"]
    (input_dir := tmp_path / "drop").joinpath("May").mkdir(parents=True)
    for name in (*file_names, "notes.md", "title_crew_roles.tsv"):
        (input_dir / name).write_text(f"header\n{name}\n")
    (input_dir / "title_crew-empty.tsv").touch()
    (input_dir / "title_crew-9.tsv.gz").write_bytes(gzip.compress(b"header\n"))
    assert sorted(row.tconst for row in load_crew()) == sorted(file_names)

    # Corrupt an already loaded file so the run fails if it is read again.
    (input_dir / "title_crew-9.tsv.gz").write_bytes(b"no longer compressed")
    (input_dir / "title_crew-1.tsv").write_text("header\nlate\n")
    rows = sorted(load_crew())
    assert (
        len({row.line_id for row in rows}) == len(rows) == 7
        and rows[-1].tconst == "late"
    )
    assert sorted(load_crew()) == rows
    staging = warehouse.layer("staging")
    assert staging.current.number == 2 and staging.table("file_log").count() == 9
    skipped = [("notes.md", "unassigned"), ("title_crew_roles.tsv", "unassigned")]
    assert_same_rows(staging.table("skipped_files"), skipped)
    assert films.load_title_dump(spark, str(input_dir), warehouse.location).isEmpty()


def test_each_review_file_is_appended_once(spark, tmp_path, output_dir):
    def append_and_get_authors():
        reviews_df = appstore.append_review_files(spark, input_dir, output_dir)
        return sorted(row.author for row in reviews_df.collect())

    initial_lines = build_line_records(
        {"reviews-0.csv": ["header", "a,first,5,2020-01-01", "a,bad,5,2020-02-30"]}
    )
    input_dir = write_tables(
        tmp_path,
        dump_lines=initial_lines,
        app_reviews=[{"row_no": 1, "author": "stored"}],
    )
    with stopped_before_publishing("app_store"):
        append_and_get_authors()
    assert append_and_get_authors() == append_and_get_authors() == ["first", "stored"]
    add_rows(
        tmp_path,
        "dump_lines",
        build_line_records({"reviews-1.csv": ["header", "a,second,,"]}, 10),
    )
    assert append_and_get_authors() == ["first", "second", "stored"]


def test_rating_files_are_upserted_incrementally(spark, tmp_path, output_dir):
    initial_lines = build_line_records(
        {"title_ratings-0.tsv": ["header", "tt1\t1\t1", "tt1\t\\N\t2", "tt2\t5\t5"]}
    )
    input_dir = write_tables(
        tmp_path, dump_lines=initial_lines, title_ratings=[{"tconst": "tt1"}]
    )
    for _ in range(2):
        merged_df = films.merge_rating_delivery(spark, input_dir, output_dir)
        assert_same_rows(
            merged_df, [("tt1", None, 2, "updated"), ("tt2", 5.0, 5, "inserted")]
        )
    add_rows(
        tmp_path,
        "dump_lines",
        build_line_records({"title_ratings-1.tsv": ["", "tt1\t\\N\t2"]}, 10),
    )
    merged_df = films.merge_rating_delivery(spark, input_dir, output_dir)
    assert_same_rows(
        merged_df, [("tt1", None, 2, "unchanged"), ("tt2", 5.0, 5, "kept")]
    )


def test_bulk_insert_records_status_of_each_app_batch(spark, hostile_dir, warehouse):
    apps_df = appstore.bulk_insert_apps(spark, hostile_dir, warehouse.location)
    assert_same_rows(
        appstore.bulk_insert_apps(spark, hostile_dir, warehouse.location), apps_df
    )
    batches_df = (
        warehouse.layer("app_store")
        .table("app_batches")
        .filter("file_name LIKE '%.csv'")
    )
    assert {
        row.file_name: (row.refusal, row.rows_inserted) for row in batches_df.collect()
    } == {
        "apps-fresh.csv": (None, 2),
        "apps-bad.csv": ("bad_line", 0),
        "apps-blank.csv": ("missing_id", 0),
        "apps-taken.csv": ("id_taken", 0),
        "apps-one.csv": ("id_repeated", 0),
        "apps-two.csv": ("id_repeated", 0),
        "apps-twice.csv": ("id_repeated", 0),
    }


def test_undeclared_feed_loads_with_inferred_schema(spark, tmp_path, warehouse):
    def load_feed():
        return films.load_detected_feed(
            spark, input_dir, warehouse.location, feed="prizes"
        )

    header = 'Size(in cm),Won,WON,"1st, note",line_id'
    files = {
        "prizes-0.csv": [header, "1,2,x,,"],
        "prizes-1.csv": ["a,b,c,d,e", "1.5,,3,,7"],
    }
    input_dir = write_tables(tmp_path, dump_lines=build_line_records(files))
    assert load_feed().dtypes[1:] == [
        ("Size_in_cm_", "double"),
        ("Won", "bigint"),
        ("WON_3", "string"),
        ("1st__note", "string"),
        ("line_id_5", "bigint"),
    ]
    add_rows(
        tmp_path,
        "dump_lines",
        build_line_records({"prizes-2.csv": [header, "tall,,,,", ",4,,,"]}, 10),
    )
    assert_same_rows(
        load_feed(),
        [
            (2, 1.0, 2, "x", None, None),
            (4, 1.5, None, "3", None, 7),
            (12, None, 4, None, None, None),
        ],
    )


def test_inferred_schema_loads_all_rows_accepted_by_declared_schema(spark, data_dir):
    loaded_ids = {
        row.line_id for row in films.load_detected_feed(spark, data_dir).collect()
    }
    declared_schema_rows = run_sql(
        data_dir, f"SELECT line_id FROM {loaded_rows('actresses')}"
    )
    assert loaded_ids >= set(declared_schema_rows["line_id"].to_pylist())


def test_exported_staging_tables_feed_downstream_jobs(spark, tmp_path, output_dir):
    files = {
        "title_basics-0.tsv": [
            "",
            "tt1\tmovie\tOld",
            "tt1\tmovie\tRain",
            "\\N\tmovie\tNobody",
        ],
        "title_crew-0.tsv": ["", "tt1\tnm0"],
        "movies-0.csv": ["", "1999,Rain,,,,,,", "1999,Old,,,,,,", "1999,Nobody,,,,,,"],
    }
    input_dir = write_tables(tmp_path / "a", dump_lines=build_line_records(files))
    films.stage_film_dumps(spark, input_dir, output_dir)
    films.load_regional_csv(spark, input_dir, output_dir)
    new_lines = build_line_records({"title_crew-1.tsv": ["", "tt1\tnm1,nm2"]})
    films.load_crew_by_position(
        spark, write_tables(tmp_path / "b", dump_lines=new_lines), output_dir
    )
    export_dir = str(tmp_path / "stored")
    assert export_stored_tables(spark, output_dir, export_dir).count() == 6
    assert_same_rows(
        regional.link_catalogs_by_name(spark, export_dir), [("movie", "Rain")]
    )
    assert_same_rows(
        films.split_directors(spark, export_dir), [("tt1", "nm1"), ("tt1", "nm2")]
    )


def test_multiline_csv_round_trip_preserves_row_order(
    spark, sample_dir, tmp_path, output_dir
):
    def collect_in_file_order(df):
        sorted_rows = df.orderBy(df.columns[0]).drop("row_no").collect()
        return [
            [None if value == "" else value for value in row] for row in sorted_rows
        ]

    tables = {
        name: collect_in_file_order(df)
        for name, df in read_store_tables(spark, sample_dir).items()
    }
    assert any(
        "\n" in (description or "") for *_, description in tables["key_benefits"]
    )
    for name, rows in tables.items():
        for part, records in enumerate((rows[:10], rows[10:])):
            with open(
                tmp_path / f"{name}-{part}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file, lineterminator="\n").writerows(
                    [range(len(rows[0])), *records]
                )
    import_store_files(spark, str(tmp_path), output_dir)
    export_stored_tables(spark, output_dir, str(tmp_path / "stored"))
    for name, rows in read_store_tables(spark, str(tmp_path / "stored")).items():
        assert collect_in_file_order(rows) == tables[name]
