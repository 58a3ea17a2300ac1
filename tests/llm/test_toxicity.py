from __future__ import annotations

import random
import zlib

from helpers_llm import ODD, documents

from staffwise.llm import toxicity

# Stand-ins for insults, made up for the test.
INSULTS = ["grumbok", "snivlar", "drobnik"]


def test_held_out_documents_and_sentences_are_told_apart(spark):
    rng = random.Random(3)
    rows, toxic = list(ODD), {}
    for i in range(100, 900):
        sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(rng.randrange(1, 12))]
        toxic[i] = i % 3 == 0
        if toxic[i]:
            at = rng.randrange(len(sentences))
            sentences[at] += f" {rng.choice(INSULTS)}{rng.choice(['', 's', 'ish'])}"
        rows.append((i, ". ".join(sentences) + "."))
    docs = documents(spark, rows, extra=True)
    labels = spark.createDataFrame([*((i, int(t)) for i, t in toxic.items()), (5, None), (4000, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = toxicity.scored(docs, model).select("doc_id", "score", toxicity.is_held_out().alias("held_out")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores if r.doc_id is not None)
    held_out = [(toxic[r.doc_id], r.score >= 0.5) for r in scores if r.held_out and r.doc_id in toxic]
    assert len(held_out) > 100
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    found = toxicity.offending_sentences(docs.where("doc_id between 100 and 899"), model).collect()
    assert sum(any(w in r.sentence for w in INSULTS) for r in found) >= 0.95 * len(found) > 0


def test_labels_of_one_class_or_none(spark):
    docs = documents(spark, ODD)
    for labels in ([], [(5, 0), (6, 0)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.score < 0.5 for r in toxicity.scored(docs, model).collect())
    assert toxicity.scored(documents(spark, []), model).count() == 0


def test_texts_beyond_the_byte_limit_take_no_places(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 20)
    monkeypatch.setattr(toxicity, "TRAINING_BYTES", 100)
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: taught.append((texts.to_pylist(), toxic.tolist())))
    docs = documents(spark, [(i, "short" if i % 4 < 2 else "long " * 50) for i in range(200)])
    toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int"))
    assert taught == [(["short"] * 40, taught[0][1])] and sum(taught[0][1]) == 20
