"""Documents: class knowledge per drug, term mentions, entity resolution, export and inventory.

Phrases are found from their rarest word: only words of a text that are the rarest
of some phrase leave the scan, each with its neighbours, which tell whether the
rest of the phrase stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safetyloom.functions.text import comparable, normalise_term, normalise_words
from safetyloom.vocab import CONDITION_NAMES, COUNTRIES, COUNTRY_ALIASES, GENDER_ALIASES, GENDERS


def drug_knowledge(drugs: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """One row per drug and expected event term of its class, with the class dose range."""
    per_class = drug_classes.select("drug_class", "dose_min", "dose_max",
                                    F.posexplode("event_types").alias("pos", "event_type"))
    return (drugs.select("drug_id", "drug_name", "drug_class").join(per_class, "drug_class")
            .select("drug_id", "drug_name", "drug_class", (F.col("pos") + 1).cast("int").alias("term_position"),
                    "event_type", "dose_min", "dose_max"))


def mention_vocabulary(drugs: DataFrame, drug_classes: DataFrame, conditions: DataFrame) -> DataFrame:
    """(phrase, kind, value, words): drug and generic names, class event terms, lower-cased condition names."""
    names = drugs.select(F.explode(F.array("drug_name", "generic_name")).alias("term"),
                         F.lit("drug").alias("kind"), F.col("drug_id").alias("value"))
    terms = drug_classes.select(F.explode("event_types").alias("term")).select(
        "term", F.lit("event_type").alias("kind"), F.col("term").alias("value"))
    names_of = conditions.filter(F.col("condition_name").isNotNull()).select(F.lower("condition_name").alias("term")).distinct()
    conds = names_of.select("term", F.lit("condition").alias("kind"), F.col("term").alias("value"))
    vocab = names.unionByName(terms).unionByName(conds).select(
        normalise_words("term").alias("phrase"), "kind", "value")
    return (vocab.filter(F.col("phrase") != "").distinct()
            .withColumn("words", F.size(F.split("phrase", " "))))


#: Up to this many phrases are sent to every task; more are matched by a shuffle.
MOST_SENT_PHRASES = 100_000


def find_phrases(texts: DataFrame, phrases: DataFrame, key: str = "doc_id", words: str = "words") -> DataFrame:
    """(``key``, ``phrase``, ``mentions``): how often each text has the words of a phrase one after another.

    ``words`` is the text and ``phrase`` a phrase as words with one space between
    them.  A phrase is looked up by the word that the fewest phrases share, so
    common words bring up few candidates.  Overlapping mentions all count.
    The words of the texts are many times larger than their compressed files
    suggest, so the join is told which side to send.
    """
    known = phrases.select("phrase").filter("phrase <> ''").distinct().select("phrase", F.split("phrase", " ").alias("parts"))
    parts = known.select("phrase", "parts", F.posexplode("parts").alias("at", "word"))
    shared = parts.groupBy("word").agg(F.count("*").alias("phrases"))
    anchors = parts.join(shared, "word").groupBy("phrase").agg(
        F.min(F.struct("phrases", (-F.length("word")).alias("short"), "at", "word")).alias("anchor"), F.first(F.size("parts")).alias("size"))
    anchors = anchors.select("phrase", "size", "anchor.at", "anchor.word")
    longest, count = anchors.agg(F.max("size"), F.count("*")).first()
    reach = longest or 1

    split = texts.select(key, F.split(words, " ").alias("w"))
    around = F.transform(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.struct(
        F.get("w", i).alias("word"), F.least(i, F.lit(reach - 1)).alias("before"),
        F.slice("w", F.greatest(i - (reach - 2), F.lit(1)), F.lit(2 * reach - 1)).alias("near")))
    placed = split.select(key, F.explode(around).alias("o")).select(key, "o.*")
    start = F.col("before") - F.col("at")
    spelt = F.array_join(F.slice("near", F.greatest(start, F.lit(0)) + 1, F.col("size")), " ")
    sought = anchors.hint("broadcast" if count <= MOST_SENT_PHRASES else "merge")
    return placed.join(sought, "word").filter((start >= 0) & (spelt == F.col("phrase"))).groupBy(key, "phrase").agg(
        F.count("*").alias("mentions"))


def link_documents(documents: DataFrame, vocab: DataFrame) -> DataFrame:
    """Whole-word mentions of vocabulary phrases per document, overlapping occurrences counted."""
    texts = documents.select("doc_id", normalise_words(F.concat_ws(" ", "title", "text")).alias("words"))
    return (find_phrases(texts, vocab).join(vocab.select("phrase", "kind", "value"), "phrase")
            .groupBy("doc_id", "kind", "value").agg(F.sum("mentions").cast("long").alias("mentions")))


def signal_evidence(signals: DataFrame, drugs: DataFrame, documents: DataFrame) -> DataFrame:
    """Each pair of ``signals`` with what the documents say: on the drug's label, and in how many case reports and studies.

    Drugs are mentioned by their own or their generic name.
    """
    names = drugs.select("drug_name", F.explode(F.array("drug_name", "generic_name")).alias("term"))
    names = names.union(signals.select("drug_name", F.col("drug_name").alias("term"))).select("drug_name", comparable("term").alias("phrase"))
    reactions = signals.select("event_type", comparable("event_type").alias("phrase")).distinct()
    texts = documents.select("doc_id", comparable(F.concat_ws("\n", "title", "text")).alias("words"))
    found = find_phrases(texts, names.select("phrase").union(reactions.select("phrase")))
    kinds = documents.select("doc_id", "doc_type", "drug_id")
    told = found.join(reactions, "phrase").select("doc_id", "event_type").join(kinds, "doc_id")
    labels = told.filter("doc_type = 'drug_label'").join(drugs.select("drug_id", "drug_name"), "drug_id").select(
        "drug_name", "event_type", F.lit(True).alias("on_label")).distinct()
    about = found.join(names.distinct(), "phrase").select("doc_id", "drug_name").distinct()
    reports = told.join(about, "doc_id").groupBy("drug_name", "event_type").agg(
        *[F.count_if(F.col("doc_type") == kind).alias(name) for kind, name in (("case_report", "case_reports"), ("literature", "literature"))])
    on_label = F.coalesce("on_label", F.lit(False))
    return signals.join(labels, ["drug_name", "event_type"], "left").join(reports, ["drug_name", "event_type"], "left").select(
        "drug_name", "event_type", "is_signal", on_label.alias("on_label"), F.coalesce("case_reports", F.lit(0)).alias("case_reports"),
        F.coalesce("literature", F.lit(0)).alias("literature"), (F.col("is_signal") & ~on_label).alias("unlabelled_signal"))


#: How case reports introduce the patient, the dose and the onset; the first of each counts.
PATIENT = r"(?i)([0-9]+)-year-old (male|female) from ([\p{L} ]+) with a history of"
DOSE, ONSET = r"(?i)([0-9]+(?:\.[0-9]+)?) mg", r"(?i)after ([0-9]+) days"


def _found(pattern: str, group: int) -> Column:
    return F.when(F.col("text").rlike(pattern), F.regexp_extract("text", pattern, group))


def extract_case_reports(documents: DataFrame, links: DataFrame, events: DataFrame, patients: DataFrame) -> DataFrame:
    """Facts stated in the free text of case reports, and the number of recorded events that each could describe.

    Numbers too large for their type and countries that are not known give null.  ``links`` has the
    terms that each document mentions.  Recorded events are counted per drug, event type and
    kind of patient before they meet the reports.
    """
    country, _ = _resolve(_found(PATIENT, 3), COUNTRIES, COUNTRY_ALIASES)
    dose = _found(DOSE, 1).try_cast("double")
    facts = documents.filter("doc_type = 'case_report'").select(
        "doc_id", "drug_id", _found(PATIENT, 1).try_cast("int").alias("age"),
        F.when(F.lower(_found(PATIENT, 2)) == "male", "M").when(F.lower(_found(PATIENT, 2)) == "female", "F").alias("gender"),
        country.alias("country"), F.when(dose < float("inf"), dose).alias("dosage_mg"), _found(ONSET, 1).try_cast("int").alias("days_to_onset"))
    terms = links.groupBy("doc_id").agg(*[F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value")))).alias(name)
                                          for kind, name in (("event_type", "event_types"), ("condition", "conditions"))])
    none = F.array().cast("array<string>")
    facts = facts.join(terms, "doc_id", "left").withColumns({c: F.coalesce(c, none) for c in ("event_types", "conditions")})
    alike = ["drug_id", "event_type", "age", "gender", "country"]
    recorded = events.join(patients.select("patient_id", "age", "gender", "country"), "patient_id").groupBy(*alike).agg(F.count("*").alias("n"))
    matching = facts.select("doc_id", *[c for c in alike if c != "event_type"], F.explode("event_types").alias("event_type")).join(
        recorded, alike).groupBy("doc_id").agg(F.sum("n").alias("matching_events"))
    return facts.join(matching, "doc_id", "left").select(
        "doc_id", "drug_id", "age", "gender", "country", "dosage_mg", "days_to_onset", "event_types", "conditions",
        F.coalesce("matching_events", F.lit(0)).cast("long").alias("matching_events"))


def _resolve(raw: Column, canon: list[str], aliases: dict[str, str]) -> tuple[Column, Column]:
    normal = {}
    for value in canon:
        normal.setdefault(value.strip().lower().replace(" ", "_"), value)
    exact = F.create_map(*[F.lit(x) for v in canon for x in (v, v)])
    by_norm = F.create_map(*[F.lit(x) for kv in normal.items() for x in kv])
    by_alias = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    key = normalise_term(raw)
    hit_exact = F.try_element_at(exact, raw)
    hit_norm = F.try_element_at(by_norm, key)
    hit_alias = F.try_element_at(by_alias, key)
    canonical = F.coalesce(hit_exact, hit_norm, hit_alias)
    method = (F.when(hit_exact.isNotNull(), "exact").when(hit_norm.isNotNull(), "normalised")
              .when(hit_alias.isNotNull(), "alias").otherwise("none"))
    return canonical, method


def match_entities(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each distinct raw country, gender and condition spelling with its canonical value and how it matched."""
    sources = [("country", patients.select(F.col("country").alias("raw_value")), COUNTRIES, COUNTRY_ALIASES),
               ("gender", patients.select(F.col("gender").alias("raw_value")), GENDERS, GENDER_ALIASES),
               ("condition_name", conditions.select(F.col("condition_name").alias("raw_value")), CONDITION_NAMES, {})]
    out = None
    for name, values, canon, aliases in sources:
        distinct = values.filter(F.col("raw_value").isNotNull()).distinct()
        canonical, method = _resolve(F.col("raw_value"), canon, aliases)
        rows = distinct.select(F.lit(name).alias("column_name"), "raw_value", canonical.alias("canonical"),
                               method.alias("method"))
        out = rows if out is None else out.unionByName(rows)
    return out


MANIFEST_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("doc_type", T.StringType()),
                                T.StructField("path", T.StringType()), T.StructField("bytes", T.LongType())])


def _writer(root: str):
    def write(batches):
        import uuid

        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        filesystem.create_dir(f"{base}_unfinished", recursive=True)
        made = set()
        for pdf in batches:
            paths, sizes = [], []
            for doc_id, doc_type, title, text in zip(pdf["doc_id"], pdf["doc_type"], pdf["title"], pdf["text"]):
                rel = f"{doc_type}/{doc_id}.txt"
                body = f"{title}\n\n{text}".encode("utf-8")
                folder = f"{base}/{doc_type}"
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                # Write under a unique name outside the exported folder, then rename onto the final name: a
                # retried or speculative task can only ever replace the file, a killed one leaves none there.
                tmp = f"{base}_unfinished/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(body)
                filesystem.move(tmp, f"{base}/{rel}")
                paths.append(rel)
                sizes.append(len(body))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "doc_type": pdf["doc_type"], "path": paths,
                                "bytes": pd.Series(sizes, dtype="int64")})
    return write


def export_documents(documents: DataFrame, root: str) -> DataFrame:
    """Write each document to ``<root>/<doc_type>/<doc_id>.txt`` (title, blank line, text) and return the manifest.

    Files are written by the executors, one Arrow batch at a time, to any
    file system Arrow can open by URI (local, HDFS, object stores).
    """
    docs = documents.select("doc_id", "doc_type", "title", "text")
    return docs.mapInPandas(_writer(root), MANIFEST_SCHEMA)


def document_inventory(files: DataFrame) -> DataFrame:
    """Files and MiB per folder and in total, from a ``binaryFile`` listing (path, length)."""
    per = files.select(F.element_at(F.split("path", "/"), -2).alias("folder"), "length")
    folders = per.groupBy("folder").agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("_bytes"))
    total = per.agg(F.lit("TOTAL").alias("folder"), F.count(F.lit(1)).alias("file_count"),
                    F.sum("length").alias("_bytes"))
    return folders.unionByName(total).select(
        "folder", F.col("file_count").cast("long").alias("file_count"),
        (F.coalesce(F.col("_bytes"), F.lit(0)) / 1048576.0).alias("mib"))
