"""Corpus dataset fixtures for the built-in jobs."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    # The contact details are synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        generate_prose(1, 40_000) + " MIT license ann@example.org",
        "CC BY cc-by Apache_License, GNU General\nPublic License; mit licenses, gnu general public",
        "😀 a@b.c@d.e 1.2.3.4.5.6.7.8 256.1.1.1 001.0.0.0000000000002 +1 (555) 010-9999",
        "4111 1111 1111 1111, 4111111111111112, +378282246310005, 1.2.3.4@5.6.7.8",
        *(generate_prose(seed) for seed in range(8)),
    ]
    page = f"<p>{generate_prose(2)}</p>\r\n\r\nWARC/1.1"
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (
                i,
                text,
                (None, "en")[i % 2],
                (None, "a", "b")[i % 3],
                text and len(text) or None,
            )
            for i, text in enumerate(texts)
        ],
        benchmark=[
            (0, None),
            (1, ""),
            (None, generate_prose(3, 24)),
            (2, generate_prose(4, 24)),
            (2, generate_prose(4, 24)),
        ],
        labels=[(i, (0, 1, None)[i % 3], None) for i in range(len(texts) + 3)],
        pages=[
            (9, "http://a.example/", page),
            (3, None, page),
            (4, "http://a.example/", page),
            (5, "http://b.example/ü x\r\nInjected: 1", None),
            (6, "", ""),
            (7, "not a url", "é" * 49),
            (8, "not a url", "é" * 49),
            (0, "http://c.example", "é" * 50),
            (1, "http://c.example#top", "é" * 50),
            (2, "http://d.example", generate_prose(5, 40_000)),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
