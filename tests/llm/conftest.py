import pytest

from strataweave.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# These notices and the URLs below are synthetic test data.
NOTICES = [
    "Released UNDER the MIT-License. under the mit license",
    "Apache License, Version 2.0; apache license version 20; cc by nc sa, CC_BY_NC\u0085 cc by nc",
    "# a\n\n# a\n \n \n# a\r\nb <c> a b c a b c a b",
]
URLS = [
    *(None, "", "net/", "://", "http://net", "HTTP://A.Example.NET/en/1?x=http://b/#c"),
    *(
        "http://example.net/EN/2",
        "http://badnet/3",
        "ftp://x.org/fr/",
        "http://example.net:80/4",
    ),
    *(
        "http://É.example.com/de/\n5",
        "http://example.com#/de/",
        "http://a.org/" + "9" * 30,
    ),
]


def _write(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            create_local_df(spark, tables.get(name, []), schema)
        )
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        generate_text(1, 30_000),
        generate_text(2, 90),
        replace_random_words(generate_text(2, 90), 1, 1),
    ]
    docs = [
        (i, text, None, [None, "a", "B"][i % 3], None) for i, text in enumerate(texts)
    ]
    pages = [(i, url, None) for i, url in enumerate(URLS)]
    return _write(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            *docs,
            docs[-1],
            docs[7],
            (None, generate_text(3, 70), None, None, None),
        ],
        labels=[
            (1, 0, 1),
            (1, 1, 0),
            (2, None, None),
            (None, 1, 1),
            (10, 1, 0),
            (99, 1, 1),
        ],
        pages=[*pages, pages[5], (None, URLS[6], "")],
        embeddings=[
            (0, [1.0, 0.0], None),
            (1, None, 1),
            (2, [0.0, 1.0], 1),
            (100, [], 1),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
