"""Tests for the built-in queries and the pipeline on sample data, edge cases and empty tables."""

import html
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routecast.llm import queries
from routecast.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    apply_random_edits,
    make_docs_df,
    generate_random_text,
)


def read_table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, small_sample, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{small_sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write tables with nulls in every column, duplicate rows, very long character runs and invalid UTF-8."""
    folder = tmp_path_factory.mktemp("odd")
    rows = [
        *EDGE_CASE_DOCS,
        (1, " " * 1_100_000 + "x"),
        (2, "a" * 300_000),
        (3, "\n" * 200_000),
        (4, ""),
    ]
    corrupted_text = F.expr("if(doc_id = 4, string(x'61FF2062C3'), text)")
    docs_df = make_docs_df(spark, rows).withColumn("text", corrupted_text).coalesce(1)
    tables = {
        "documents": docs_df.selectExpr("*", "if(doc_id > 3, 'en', NULL) AS lang"),
        "labels": docs_df.selectExpr(
            "*", "nullif(doc_id % 2, 0) AS quality", "doc_id % 2 AS toxic"
        ),
        "benchmark": docs_df.selectExpr("*", "doc_id AS item_id"),
        "pages": docs_df.selectExpr(
            "*", "doc_id AS page_id", "string(NULL) AS url", "text AS html"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_every_edge_case_row_has_a_result(spark, odd_folder, query):
    result_df = query(spark, odd_folder)
    id_counts = Counter(
        row[:1] for row in result_df.collect() if not row.asDict().get("first_token")
    )
    assert id_counts == collect_multiset(
        queries.read_table(spark, odd_folder, "documents"), "doc_id"
    )


@pytest.mark.parametrize(
    "query, find, kinds",
    [
        (
            queries.personal_data_spans,
            brute_force.personal_data,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, brute_force.secrets, ["assign", "access", "hex"]),
    ],
)
def test_span_digests_match_brute_force(spark, sample, query, find, kinds):
    expected = Counter()
    for doc in read_table_rows(sample, "documents"):
        spans = find(doc["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        expected[
            doc["doc_id"],
            *counts,
            brute_force.digest(spans),
            brute_force.format_spans(spans),
        ] += 1
    assert collect_multiset(query(spark, sample)) == expected


def test_language_detection_is_accurate_on_holdout_set(spark, sample):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample, "documents")
    }
    rows = queries.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and sum(is_correct) > 0.98 * len(is_correct)


def test_cli_extracts_article_text_from_sample_pages(spark, sample, store):
    expected = Counter()
    for page in read_table_rows(sample, "pages"):
        (article,) = re.findall("(?s)<article>(.*)</article>", page["html"])
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    main(["page_main_text", "--input", sample, "--output", store])
    assert collect_multiset(spark.read.parquet(store)) == expected


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The insults are nonsense words made up for the test.
    rng, folder = random.Random(1), str(tmp_path)
    clean_docs = [(n, generate_random_text(rng, 120)) for n in range(60)]
    toxic_docs = [
        (n, f"{generate_random_text(rng, 50)} blorg quoxle") for n in range(100, 130)
    ]
    question = generate_random_text(rng, 20)
    source_words = clean_docs[3][1].split()
    injected_docs = [
        (200, clean_docs[0][1]),
        (201, f"{clean_docs[1][1]}\nand a line of its own"),
        (202, apply_random_edits(rng, clean_docs[2][1], 1) + " more"),
        (203, f"{generate_random_text(rng, 300)} {question}"),
        (
            204,
            " ".join(
                "other" if i in (40, 80) else word
                for i, word in enumerate(source_words)
            ),
        ),
    ]
    labels = [(n, 1, int(n >= 100)) for n, _ in clean_docs + toxic_docs[:20]]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    make_docs_df(spark, [(1, question)], ("item_id", "text")).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    docs_df, removed_ids = (
        make_docs_df(spark, clean_docs + toxic_docs + injected_docs + EDGE_CASE_DOCS),
        {},
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        removed_ids[name] = sorted(
            n
            for (n,) in collect_multiset(input_df, "doc_id")
            - collect_multiset(docs_df, "doc_id")
        )
    assert removed_ids == {
        "toxicity": list(range(100, 130)),
        "line_dedup": [200],
        "near_duplicates": [204, 9004],
        "decontamination": [203],
    }
    assert (
        collect_multiset(docs_df, "doc_id", "text")[201, "and a line of its own"] == 1
    )
    _, (remaining_text, _, n_deleted) = brute_force.remove_repeated_runs(
        [clean_docs[2][1], injected_docs[2][1]]
    )
    assert (
        n_deleted > 0
        and collect_multiset(docs_df, "doc_id", "text")[202, remaining_text] == 1
    )
    assert collect_multiset(pack(spark, docs_df, folder), "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )
