from __future__ import annotations

import random

import corpus_pipeline
from helpers_llm import ODD, documents, prose

from staffwise.llm.components import components


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = [*chain, *star, (5, 5), (3, 2), (2, 3), (4, 3)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 1000 for i in range(1001, 1100)} | {3: 2, 4: 2}


def test_stages_handle_odd_and_empty_tables(spark):
    # The mail address is made up for the test.
    rows = [*ODD, *((100 + i, prose(80, i) + " mail ann.lee@example.com") for i in range(40)), (900, prose(80, 3) + " and")]
    for docs in (documents(spark, rows), documents(spark, [])):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
            assert docs.columns == columns or name == "encoding"
            kept = docs.collect()
            if name == "near duplicates" and kept:
                assert {103} == {r.doc_id for r in kept} & {103, 900}
            if name == "personal data" and kept:
                assert all("ann.lee" not in r.text and r.n_chars == len(r.text) for r in kept)
