"""Document jobs: knowledge and matching against SQL, mentions against a brute-force scan, exported files."""

from __future__ import annotations

import os
import re

import pytest

from safetyloom.plans import documents
from safetyloom.plans.documents_sql import CASE_FACTS, DOCUMENTS_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DOCUMENTS_SQL))
def test_documents_match_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(documents, name)(spark, root), root, DOCUMENTS_SQL[name])


def _norm(s):
    return re.sub(r"[^a-z0-9]+", " ", (s or "").lower()).strip()


def _count(words, phrase):
    p = phrase.split(" ")
    return sum(1 for i in range(len(words) - len(p) + 1) if words[i:i + len(p)] == p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mentions_equal_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r["doc_id"], r["kind"], r["value"]): r["mentions"]
           for r in documents.link_documents(spark, root).collect()}
    drugs = spark.read.parquet(f"{root}/drugs.parquet").collect()
    classes = spark.read.parquet(f"{root}/drug_classes.parquet").collect()
    conds = spark.read.parquet(f"{root}/conditions.parquet").select("condition_name").distinct().collect()
    vocab = set()
    for d in drugs:
        vocab |= {(_norm(d["drug_name"]), "drug", d["drug_id"]), (_norm(d["generic_name"]), "drug", d["drug_id"])}
    for c in classes:
        vocab |= {(_norm(t), "event_type", t) for t in c["event_types"]}
    for c in conds:
        if c["condition_name"] is not None:
            vocab.add((_norm(c["condition_name"].lower()), "condition", c["condition_name"].lower()))
    want = {}
    for doc in spark.read.parquet(f"{root}/safety_documents.parquet").collect():
        words = _norm(f"{doc['title'] or ''} {doc['text'] or ''}").split(" ")
        for phrase, kind, value in vocab:
            if phrase:
                n = _count(words, phrase)
                if n:
                    want[(doc["doc_id"], kind, value)] = want.get((doc["doc_id"], kind, value), 0) + n
    assert got == want


def test_whole_words_only(spark):
    from safetyloom.operators import documents as D
    docs = spark.createDataFrame([("d1", "T", "Angioedema, not edema-free; edema edema")],
                                 "doc_id string, title string, text string")
    vocab = spark.createDataFrame([("edema", "event_type", "edema", 1), ("edema edema", "event_type", "x", 2)],
                                  "phrase string, kind string, value string, words int")
    got = {(r["value"], r["mentions"]) for r in D.link_documents(docs, vocab).collect()}
    assert got == {("edema", 3), ("x", 1)}


@pytest.mark.parametrize("most", [100_000, 1])
def test_words_of_texts_are_never_sent_whole(spark, tmp_path, monkeypatch, most):
    from safetyloom.operators import documents as D
    monkeypatch.setattr(D, "MOST_SENT_PHRASES", most)
    # Repeated text: the file is tiny, its words are not.
    spark.range(50).selectExpr("id AS doc_id", "repeat('severe skin rash and fever ', 2000) AS words").write.parquet(str(tmp_path / "texts"))
    phrases = spark.createDataFrame([("skin rash",), ("fever",)], "phrase string")
    found = D.find_phrases(spark.read.parquet(str(tmp_path / "texts")), phrases)
    assert {(r["phrase"], r["mentions"]) for r in found.collect()} == {("skin rash", 2000), ("fever", 2000)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("rightHint=(strategy=broadcast)" in plan) == (most > 1) and ("rightHint=(strategy=merge)" in plan) == (most == 1)


def test_export_and_inventory(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "docs")
    manifest = documents.export_documents(spark, root, out).collect()
    again = documents.export_documents(spark, root, out).collect()
    assert len(manifest) == len(again) == spark.read.parquet(f"{root}/safety_documents.parquet").count()
    src = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/safety_documents.parquet").collect()}
    for m in manifest[:20]:
        body = open(os.path.join(out, m["path"]), "rb").read()
        assert body == f"{src[m['doc_id']]['title']}\n\n{src[m['doc_id']]['text']}".encode()
        assert len(body) == m["bytes"]
    files = [f for _, _, fs in os.walk(out) for f in fs]
    assert len(files) == len(manifest)
    inv = {r["folder"]: r for r in documents.document_inventory(spark, root, str(tmp_path / "inv")).collect()}
    assert inv["TOTAL"]["file_count"] == len(manifest)
    assert inv["TOTAL"]["mib"] == pytest.approx(sum(m["bytes"] for m in manifest) / 1048576)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_narratives_state_every_fact(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    written = documents.write_case_narratives(spark, root)
    assert_same(written.drop("narrative"), root, CASE_FACTS)
    headings = ["Patient Information", "Drug Regimen", "Adverse Event Description", "Clinical Assessment", "Causality Assessment",
                "Management and Outcome", "Reporter Comments"]
    for row in written.limit(300).collect():
        text = row["narrative"]
        assert [line for line in text.split("\n") if line in headings] == headings
        facts = [row[c] for c in ("event_id", "drug_name", "event_type", "severity", "outcome", "onset", "dosage_mg", "frequency")]
        assert all(("unknown" if fact is None else str(fact)) in text for fact in [*facts, *row["medical_history"], *row["co_medication"]])


def test_facts_of_odd_case_reports(spark):
    from safetyloom.operators import documents as D
    # Made-up reports: other letter case, two statements, an unknown country, numbers too large.
    texts = ["A 61-Year-Old FEMALE from United States with a history of gout. A 20-year-old male from France with a history of gout. 2.5 MG, then 5 mg",
             "99999999999-year-old male from Atlantis with a history of x after 99999999999 days", "a 30-year-old male from U.S. with a history of x",
             "After 12 days, 007 mg", None]
    docs = spark.createDataFrame([(str(i), "case_report", "D", t) for i, t in enumerate(texts)], "doc_id string, doc_type string, drug_id string, text string")
    links = spark.createDataFrame([("0", "event_type", "rash"), ("0", "drug", "D")], "doc_id string, kind string, value string")
    events = spark.createDataFrame([("p", "D", "rash"), ("p", "D", "rash"), ("q", "D", "rash"), ("p", "D", "fever")], "patient_id string, drug_id string, event_type string")
    patients = spark.createDataFrame([("p", 61, "F", "US"), ("q", 61, "F", None)], "patient_id string, age int, gender string, country string")
    found = {r["doc_id"]: tuple(r)[2:] for r in D.extract_case_reports(docs, links, events, patients).collect()}
    none = (None,) * 5 + ([], [], 0)
    assert found == {"0": (61, "F", "US", 2.5, None, ["rash"], [], 2), "1": (None, "M", *none[2:]), "2": none,
                     "3": (None, None, None, 7.0, 12, [], [], 0), "4": none}
