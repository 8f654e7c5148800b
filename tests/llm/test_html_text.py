"""Tests for main-text extraction on synthetic pages outside the decision tree's training set."""

import random
from collections import Counter

from routecast.llm.html_examples import N_PAGES, generate_example_pages
from routecast.llm.html_text import extract_main_text, train_block_tree
from tests.llm.corpus import collect_multiset, make_docs_df, generate_random_text

PAGE_COLUMNS = ("page_id", "html")
FIRST, SECOND, OTHER = (
    generate_random_text(random.Random(seed), 70) for seed in range(3)
)
MENU_HTML = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World news", "About")
)

PAGES = {
    f"""<!DOCTYPE html><title>Site</title><style>p {{}}</style><script>x = "<p>no</p>"</script>
    <header><h1>Daily Sample</h1><nav><ul>{MENU_HTML}</ul></nav></header><!-- <p>no</p> -->
    <div id="cookieNotice">{OTHER}</div><main><article><h1>Fish &amp; chips</h1>
    <p>Un<b>believ</b>able&#33; 1 < 2<br>caf&eacute; &lt;b&gt;<p>{FIRST}
    <div class="ad-slot">{OTHER}</div><p>Yes.</p><ul><li>one<li>two\n\t items</ul>
    <form><label>Mail</label><button>Sign up</button></form></article>
    <section class="comments"><article><p>{OTHER}</p></article></section></main>
    <aside><p>{OTHER}</aside><footer>&copy; {OTHER}""": (
        f"Fish & chips Unbelievable! 1 < 2 café <b> {FIRST} Yes. one two items"
    ),
    f"""<BODY class="has-sidebar"><div class="top-menu">{MENU_HTML}</div><div class="with-sidebar">
    <div class="entry-content"><H2>Title</H2><p title="a>b">{FIRST} <a href=x>source</a></p></div>
    <div id="sidebar"><p>{OTHER}</p></div></div><div>All rights reserved</div>""": (
        f"Title {FIRST} source"
    ),
    f"""<div><ul>{MENU_HTML}</ul></div><div>Buy now</div><div><h1>Plain</h1><p>{FIRST}</p><p>Short.</p>
    <p>{SECOND}</p></div><div>{MENU_HTML}</div><div>Imprint and terms</div>""": (
        f"Plain {FIRST} Short. {SECOND}"
    ),
    f"<p>Welcome<ul>{MENU_HTML}</ul><p>{FIRST}<p>Short.<p>{SECOND}<ul>{MENU_HTML}</ul><p>Terms of use": (
        f"{FIRST} Short. {SECOND}"
    ),
    f"<form><nav>{MENU_HTML}</nav><article><h1>In</h1><p>{FIRST}</article></form>": f"In {FIRST}",
    f"""<div class="main-header"><h2>Site</h2></div>
    <main><article><h1>Own</h1><p>{FIRST}</article><div><p>{OTHER}</div></main>""": f"Own {FIRST}",
    f"<div><p>{FIRST}</div><article>A short teaser</article>": FIRST,
    f"</div></p><article><p>{FIRST}<script>never closed": FIRST,
    f"<article><p>{FIRST}<a href='cut": FIRST,
    "<article>" + f"<div><p>{FIRST}" * 3_000: " ".join([FIRST] * 3_000),
    "<!--" + "<a " * 50_000: "",
    f"<nav>{MENU_HTML}</nav>": "",
    f"<article class='comments-open'><h1><a href=x>Linked</a></h1><p>{FIRST}": f"Linked {FIRST}",
    f"<article>&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
    FIRST: FIRST,
    "": "",
    None: "",
}


def test_extracts_only_main_text(spark):
    rows = [*enumerate(PAGES), (None, FIRST), (None, FIRST)]
    pages_df = make_docs_df(spark, rows, PAGE_COLUMNS).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.drop("html").columns
    assert collect_multiset(extracted_df, "page_id", "text") == Counter(
        (n, PAGES[page]) for n, page in rows
    )


def test_high_recall_and_precision_on_held_out_pages(spark):
    examples = generate_example_pages(N_PAGES + 300)[N_PAGES:]
    pages_df = make_docs_df(
        spark, [(n, page) for n, (page, _) in enumerate(examples)], PAGE_COLUMNS
    )
    word_counts = Counter(
        word
        for row in extract_main_text(pages_df).collect()
        for word in row.text.split()
    )
    assert word_counts["main"] > 0.99 * sum(len(text.split()) for _, text in examples)
    assert word_counts["main"] > 0.98 * word_counts.total()


def test_trains_tree_on_labelled_pages(spark):
    template = "<p>{}</p><footer>{}</footer>"
    rows = [(template.format(FIRST, f"note {n}"), f"note {n}") for n in range(20)] + [
        (None, None)
    ]
    tree = train_block_tree(spark.createDataFrame(rows, "html string, text string"))
    pages_df = make_docs_df(
        spark, [(1, template.format(SECOND, "the end"))], PAGE_COLUMNS
    )
    assert collect_multiset(extract_main_text(pages_df, tree), "text") == {
        ("the end",): 1
    }
