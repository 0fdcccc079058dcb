import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    as_documents,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=as_documents(EDGE_CASE_DOCUMENTS),
        labels=[
            dict(doc_id=doc_id, quality=[1, None][doc_id == 4])
            for doc_id in (4, 7, 10, None)
        ],
        benchmark=[
            dict(text=generate_text("no id", 20)),
            dict(item_id=1),
            dict(item_id=2, text=""),
        ],
        pages=[
            dict(page_id=1),
            dict(url="", html=""),
            dict(page_id=1, url="://", html="<"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
