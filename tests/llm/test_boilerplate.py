from candlemill.llm.boilerplate import strip_boilerplate, strip_boilerplate_from_pages
from candlemill.llm.url_filter import url_host
from tests.llm.corpora import to_multiset, make_docs_df

PAGES = [
    (1, "Menu\nfirst\n\nHalf\n Menu\r", "big"),
    (2, "second\n\nMenu\nHalf", "big"),
    (2, "second\n\nMenu\nHalf", "big"),
    (None, "Menu", "big"),
    (4, "Menu\n\nHalf", "big"),
    (5, None, "big"),
    (6, "", "big"),
    (7, "echo\n\n" * 9, "big"),
    (8, "Menu\nsmall", "small"),
    (9, "Menu\nsmall", "small"),
    *[(10, "Menu", None)] * 3,
]


def test_removes_line_only_from_site_where_it_exceeds_max_ratio(spark, either_plan):
    assert to_multiset(
        strip_boilerplate(make_docs_df(spark, PAGES), max_ratio=0.5)
    ) == to_multiset(
        [
            (1, "big", "first\n\nHalf", 5, 2),
            *[(2, "big", "second\n\nHalf", 4, 1)] * 2,
            (None, "big", "", 1, 1),
            (4, "big", "\nHalf", 3, 1),
            (5, "big", None, 0, 0),
            (6, "big", "", 0, 0),
            (7, "big", "echo\n\n" * 9, 19, 0),
            (8, "small", "Menu\nsmall", 2, 0),
            (9, "small", "Menu\nsmall", 2, 0),
            *[(10, None, "Menu", 1, 0)] * 3,
        ]
    )


def test_preserves_unique_lines_and_all_columns_of_long_pages(spark):
    unique_lines = [
        [f"page {page} line {n}" for n in range(20_000)] for page in range(3)
    ]
    texts = [
        "\n".join(f"{line}\nlink {n}" for n, line in enumerate(lines))
        for lines in unique_lines
    ]
    pages_df = make_docs_df(
        spark, [(n, text, f"https://A.example/{n}") for n, text in enumerate(texts)]
    )
    stripped_df = strip_boilerplate_from_pages(pages_df, url_host("source"))
    assert stripped_df.columns == pages_df.columns
    assert to_multiset(stripped_df.drop("text")) == to_multiset(pages_df.drop("text"))
    assert [
        row.text.split("\n") for row in sorted(stripped_df.collect())
    ] == unique_lines


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(make_docs_df(spark, [])).isEmpty()
