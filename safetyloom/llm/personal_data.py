"""Finds and redacts e-mail addresses, IP addresses, card numbers and phone numbers with built-in functions only.

Strict patterns find the clear cases.  Generous patterns then propose further
spans, such as each of two card numbers that stand side by side, which a
strict pattern reads as one long number and refuses.  Boosted trees score the
proposals from their format and surroundings; they learn from the clear cases
and from made-up examples, genuine and false.  Each kind has its own threshold,
which keeps false finds rare; proposals above it are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetyloom.llm.columns import materialise

KINDS = ("email", "ip", "card", "phone")
#: Leftmost matches without overlap; possessive and anchored to the start of a run, so long runs cost linear time.
#: Numbers with too few digits for a card are passed over at once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous patterns for proposals, sought in the whole text; those of numbers at every place, so matches can overlap.
LOOSE = {
    "email": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:\x20?[(\[{]\x20?at\x20?[)\]}]\x20?|\x20at\x20(?=[a-z0-9.-]++\x20dot\x20))"
              r"[a-z0-9-]++(?:(?:\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?|\x20dot\x20|\x20\.\x20|\.)[a-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\)|\x20?[(\[]dot[)\]]\x20?)[0-9]{1,3}){3}(?![0-9])",
    "card": (r"(?<![0-9])(?:[0-9]{15,19}|[0-9]{4}(?:[\x20./-]{1,3}[0-9]{4}){3}|3[47][0-9]{2}[\x20.-][0-9]{6}[\x20.-][0-9]{5})(?![0-9])"),
    "phone": (r"(?<![0-9+])(?:\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}"
              r"|(?:\+|00)[1-9][0-9]{0,2}[\x20./-]?(?:\(0?[0-9]{1,4}\)|[0-9]{1,5})(?:[\x20./-]?[0-9]{2,8}){1,4}"
              r"|\([0-9]{2,5}\)[\x20.-]?[0-9]{3,8}(?:[\x20.-][0-9]{2,5}){0,3}"
              r"|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}"
              r"|0[1-9][0-9]{0,4}(?:[\x20./-][0-9]{2,8}){1,4})(?![0-9])"),
}
_SPAN = "struct<start:int,end:int,text:string>"
_MATCH = "struct<start:int,end:int,text:string,good:boolean>"
_FEATURES = ("kind", "n_chars", "n_digits", "n_separators", "passes", "joined_before", "joined_after", "form", "ending", "cue")
#: An at-sign that is written out, in brackets or as a word.
_WRITTEN_AT = r"(?i)[(\[{]\x20?at\x20?[)\]}]|\x20at\x20[a-z0-9.-]++\x20dot\x20"
#: Domain endings that are no country's; those of countries have two letters.
_ENDINGS = "com|org|net|edu|gov|mil|int|info|biz|name|pro|app|dev|online|shop|site|xyz"
#: Words shortly before a span that speak for its kind, and words that speak against it.
CUES = {"phone": (r"(?i)\b(?:tel|telephone|telefon|t\u00e9l\u00e9phone|t\u00e9l|tel\u00e9fono|phone|fon|fax|mobile?|m\u00f3vil|portable|handy|cell|call|ring|dial|sms)\b[^0-9]{0,12}$",
                  r"(?i)\b(?:order|invoice|isbn|issn|article|item|serial|part|ref|reference|account|version|no|nr|id|sku|vol)\b[^0-9a-z]{0,4}$"),
        "email": (r"(?i)(?:mail|contact|kontakt|write to|schreib\w*|address|adresse)\W[^0-9@]{0,12}$", r"(?i)\b(?:look|meet|arrive)\W{1,4}$")}


def _found(text: Column, pattern: str) -> Column:
    """Every match with its place: the texts between matches give the places, counted in characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        end = at + F.length(pair["match"])
        span = F.struct(at.alias("start"), end.alias("end"), pair["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(matches.alias("match"), between.alias("gap")), lambda p: p["match"].isNotNull())
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(pairs, empty, add, lambda state: state["spans"])


def _found_anywhere(text: Column, pattern: str) -> Column:
    """Matches that begin at any place, overlapping ones included."""
    ahead, padded = f"(?=({pattern}))", F.concat(F.lit("\n"), text)
    pairs = F.filter(F.arrays_zip(F.regexp_extract_all(padded, F.lit(ahead), F.lit(1)).alias("match"),
                                  F.split(padded, ahead, -1).alias("gap")), lambda p: p["match"].isNotNull())

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        span = F.struct(at.alias("start"), (at + F.length(pair["match"])).alias("end"), pair["match"].alias("text"))
        return F.struct(at.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(pairs, empty, add, lambda state: state["spans"])


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def value(at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(at % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + value(at)) % 10 == 0


def passes(kind: str, text: Column) -> Column:
    """The check that a strict match of ``kind`` must pass."""
    digits = F.translate(text, "+ ().-", "")
    if kind == "ip":
        return text.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """All matches of the strict pattern, with the outcome of their check."""
    needed = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))
    checked = F.transform(_found(text, STRICT[kind]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"), passes(kind, s["text"]).alias("good")))
    return F.when(needed, checked).otherwise(F.array().cast(f"array<{_MATCH}>"))


def _proposals(text: Column, kind: str, certain: Column) -> Column:
    """Generous matches in the whole text that share no character with a ``certain`` span."""
    needed, found = (_WRITTEN_AT, _found) if kind == "email" else ("[0-9]", _found_anywhere)
    fresh = F.filter(found(text, LOOSE[kind]), lambda s: ~F.exists(certain, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))
    return F.when(text.rlike(needed), fresh).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _apart(spans: Column) -> Column:
    """Spans that do not overlap: from left to right, each that begins after the last one taken has ended."""
    def add(state: Column, span: Column) -> Column:
        taken = F.struct(span["end"].alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        return F.when(span["start"] >= state["at"], taken).otherwise(state)

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:int>>").alias("spans"))
    return F.transform(F.aggregate(ordered, empty, add, lambda state: state["spans"]),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _examples(kind: str, spans: Column, text: Column) -> Column:
    """Spans with their kind's number, the 24 characters before them and the one after."""
    return F.transform(spans, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
        F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(1)).alias("after")))


#: Dates, and years in brackets, that look like phone numbers.
_DATE = r"^(?:[0-3]?[0-9][\x20./-][0-3]?[0-9][\x20./-](?:19|20)[0-9]{2}(?:[^0-9].*)?|\((?:19|20)[0-9]{2}\).*)$"


def _by_kind(values: dict[str, Column]) -> Column:
    """The value of the row's kind; 0 for kinds without one."""
    return reduce(lambda rest, k: F.when(F.col("kind") == KINDS.index(k), values[k]).otherwise(rest), values, F.lit(0))


def _form() -> Column:
    """How clearly a span is written as its kind; for e-mail addresses, whether the at-sign is one (2), in brackets (1) or a word (0).

    Phone numbers: with country code (3), area code in brackets (2), usual groups (1) or any others (0).
    """
    return _by_kind({"email": F.when(F.contains("text", F.lit("@")), 2).when(F.col("text").rlike(r"[(\[{]"), 1).otherwise(0),
                     "phone": F.when(F.col("text").rlike(r"^(?:\+|00)"), 3).when(F.col("text").rlike(r"^\("), 2)
                     .when(F.col("text").rlike(r"^(?:[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|0[0-9]+[\x20/-][0-9]{3,}.*)$"), 1).otherwise(0)})


def _ending() -> Column:
    """Whether an e-mail address ends like one: 2 for general endings, 1 for two letters, else 0."""
    return _by_kind({"email": F.when(F.col("text").rlike(rf"(?i)[^a-z0-9-](?:{_ENDINGS})$"), 2)
                     .when(F.col("text").rlike("(?i)[^a-z0-9-][a-z]{2}$") & ~F.contains("text", F.lit(" . ")), 1).otherwise(0)})


def _features(examples: DataFrame) -> DataFrame:
    """Format and context of each example as numbers."""
    digits = F.regexp_replace("text", "[^0-9]", "")
    check = _by_kind({
        "email": F.lit(1), "ip": passes("ip", F.regexp_replace("text", "[^0-9]+", ".")).cast("int"),
        "card": F.when(F.length(digits).between(15, 19), _luhn(digits)).otherwise(False).cast("int"),
        "phone": (F.length(digits).between(8, 15) & ~F.col("text").rlike(_DATE)).cast("int")})
    cue = _by_kind({k: F.when(F.col("before").rlike(good), 1).when(F.col("before").rlike(bad), -1).otherwise(0)
                    for k, (good, bad) in CUES.items()})
    return examples.withColumns({
        "form": _form(), "ending": _ending(), "cue": cue,
        "n_chars": F.length("text"), "n_digits": F.length(F.regexp_replace("text", "[^0-9]", "")),
        "n_separators": F.length(F.regexp_replace("text", "[A-Za-z0-9]", "")), "passes": check,
        "joined_before": F.col("before").rlike("[A-Za-z0-9._-]$").cast("int"),
        "joined_after": F.col("after").rlike("[A-Za-z0-9_]").cast("int")})


def _digits(width: int, salt: int) -> Column:
    """``width`` digits that follow from the row's ``id``."""
    return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** width)).cast("string"), width, "0")


def _number(low: int, high: int, salt: int) -> Column:
    """A number from ``low`` to ``high`` that follows from the row's ``id``."""
    return (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(high - low + 1)) + low).cast("string")


def _in_fours(digits: Column, gap: str) -> Column:
    return F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1" + gap)


def _word(salt: int) -> Column:
    """Three to nine letters that follow from the row's ``id``."""
    return F.substring(F.translate(F.md5(F.concat(F.col("id").cast("string"), F.lit(f" {salt}"))), "0123456789", "ghiklmnoprst"),
                       F.lit(1), _number(3, 9, salt).cast("int"))


def _practice_addresses() -> tuple[list, list]:
    """Written-out e-mail addresses, and ordinary text that has an at-sign written out; with the words before where they matter."""
    one, two, three = _word(11), _word(12), _word(13)
    general = F.element_at(F.split(F.lit(_ENDINGS), r"\|"), _number(1, _ENDINGS.count("|") + 1, 14).cast("int"))
    country = F.substring(three, 1, 2)
    join = lambda *parts: F.concat(*[F.lit(x) if isinstance(x, str) else x for x in parts])
    genuine = [join(one, at, two, dot, ending) for at in (" (at) ", "(at)", " [at] ") for dot in (" (dot) ", "[dot]", ".") for ending in (general, country)]
    genuine += [join(one, "@", two, ".", general), join(one, " at ", two, " dot ", general),
                (join(one, " at ", two, " dot ", country), "e-mail: ")]
    hours = join(_number(1, 12, 15), ".", _digits(2, 16))
    false = [join(one, at, rest) for at in (" (at) ", " [at] ", "(at)")
             for rest in (hours, join(two, ".", F.concat(three, F.lit("q"))), join(two, " . ", three), join(two, " . ", country))]
    return genuine, false + [join(one, " at ", two, " dot ", F.concat(three, F.lit("q"))), join(one, " at ", two, " dot ", country)]


def _practice_texts() -> dict[str, tuple[list, list]]:
    """Genuine and false spans of each kind in the forms that proposals take, made from the row's ``id``.

    A pair holds a span and the words before it.
    """
    body = F.concat(F.lit("4"), _digits(14, 1))
    checked = [F.concat(body, F.lit(str(d))) for d in range(10)]
    card = F.filter(F.array(*checked), _luhn)[0]
    wrong = F.filter(F.array(*checked), lambda c: ~_luhn(c))[F.pmod("id", F.lit(9)).cast("int")]
    octets = [_number(0, 255, k) for k in range(2, 6)]
    join = lambda *parts: F.concat(*[F.lit(x) if isinstance(x, str) else x for x in parts])
    area, three, four = _number(201, 989, 17), _digits(3, 8), _digits(4, 9)
    clear = [join("(", area, ") ", three, "-", four), join("(0", _number(20, 999, 18), ") ", _digits(6, 19)), join("00", _number(1, 99, 6), " ", _number(10, 999, 18), " ", four, " ", _digits(4, 10)),
             join("00", _number(10, 99, 6), _digits(9, 10)), join(area, "-", three, "-", four), join(area, ".", three, ".", four),
             join("0", _number(20, 999, 18), " ", four, " ", _digits(4, 10)), join("0", _number(20, 999, 18), "/", _digits(7, 10))]
    vague = [join(area, " ", three, " ", four), join("0", _number(1, 9, 18), *[x for k in range(20, 24) for x in (" ", _digits(2, k))])]
    year = _number(1900, 2099, 24)
    dates = [join("0", _number(1, 9, 18), gap, "0", _number(1, 9, 25), gap, year) for gap in "./-"]
    dates += [join("(", year, ") ", _digits(4, 9), "-", _digits(4, 10))]
    phone = lambda gap: F.concat(F.lit("+"), _number(1, 99, 6), F.lit(gap), _digits(3, 7), F.lit(gap), _digits(3, 8), F.lit(gap), _digits(4, 9))
    return {
        "email": _practice_addresses(),
        "ip": ([F.concat_ws(".", *octets)], [F.concat_ws(".", _number(256, 999, 2), *octets[1:]), F.concat_ws(".", *octets[:3], _number(256, 999, 5))]),
        "card": ([card, _in_fours(card, " "), _in_fours(card, "-")], [wrong, _in_fours(wrong, " "), _in_fours(wrong, "-")]),
        "phone": ([phone(" "), phone("-"), F.concat(F.lit("+1 ("), _digits(3, 7), F.lit(") "), _digits(3, 8), F.lit("-"), _digits(4, 9)),
                   *clear, *[(number, "phone: ") for number in clear + vague]],
                  [*vague, *dates, *[(number, "order no. ") for number in clear[4:] + vague], F.concat(F.lit("+"), _digits(2, 7), F.lit(" "), _digits(3, 8)), F.concat(F.lit("+"), _digits(16, 7))]),
    }


def _practice(spark: SparkSession, rows: int = 200) -> DataFrame:
    """Labelled examples of every kind and form, the same for every input, so that small inputs teach as much as large ones."""
    pairs = [(kind, label, *(text if isinstance(text, tuple) else (text, " ")))
             for kind, sides in _practice_texts().items() for label, texts in zip((1.0, 0.0), sides) for text in texts]
    examples = [F.struct(F.lit(KINDS.index(kind)).alias("kind"), text.alias("text"), F.lit(before).alias("before"),
                         F.lit(" ").alias("after"), F.lit(label).alias("label")) for kind, label, text, before in pairs]
    return spark.range(0, rows, 1, 1).select(F.inline(F.array(*examples)))


def _thresholds(scored: DataFrame, precision: float = 0.99) -> dict[int, float]:
    """For each kind the lowest score from which ``precision`` of the examples are genuine, halfway to the next lower score.

    ``scored`` has ``kind``, ``label``, ``weight`` and score ``p``.  A kind whose examples never reach that precision is left out.
    """
    levels = scored.groupBy("kind", F.round("p", 3).alias("p")).agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n"))
    found: dict[int, float] = {}
    collected = levels.collect()
    for kind in range(len(KINDS)):
        rows = sorted((r for r in collected if r["kind"] == kind), key=lambda r: -r["p"])
        good = n = 0
        for row, lower in zip(rows, [*(r["p"] for r in rows[1:]), 0.0]):
            good, n = good + row["good"], n + row["n"]
            if good >= precision * n:
                found[kind] = (row["p"] + lower) / 2
    return found


def _lessons(strict: DataFrame) -> DataFrame:
    """Practice examples and every strict span, counted by their features, with the ``weight`` of each row.

    Examples with equal features teach the same, so the rows grow with the variety of the spans and not with their
    number.  Strict spans weigh no more in total than the practice examples: these hold all the false ones.
    """
    columns = ["kind", "text", "before", "after", "label"]
    both = _practice(strict.sparkSession).select(*columns, F.lit(False).alias("strict")).union(
        strict.withColumn("label", F.lit(1.0)).select(*columns, F.lit(True)))
    counted = _features(both).groupBy(*_FEATURES, "label", "strict", (F.abs(F.xxhash64("text")) % 4 == 0).alias("held")).agg(F.count("*").alias("n"))
    counted = materialise(strict.sparkSession, counted, "personal_data_examples")
    totals = {row["strict"]: row["n"] for row in counted.groupBy("strict").agg(F.sum("n").alias("n")).collect()}
    share = min(1.0, totals[False] / totals.get(True, 1))
    return counted.withColumn("weight", F.col("n") * F.when(F.col("strict"), share).otherwise(1.0))


def _fit(strict: DataFrame) -> tuple[PipelineModel, dict[int, float]]:
    """Boosted trees over practice examples and all strict spans, with the threshold of each kind."""
    both = _lessons(strict)
    trees = GBTClassifier(maxIter=10, maxDepth=5, seed=7, featuresCol="features", labelCol="label", weightCol="weight")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(_FEATURES), outputCol="features"), trees]).fit(both.filter("NOT held"))
    scored = model.transform(both.filter("held")).select("kind", "label", "weight", vector_to_array("probability")[1].alias("p"))
    return model, _thresholds(scored)


def find_personal_data(documents: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """``documents`` with ``strict_spans`` and ``spans``: arrays of (kind number in ``KINDS``, start, end).

    Positions count characters, end exclusive; spans are ordered by kind, then
    start.  ``spans`` holds the strict ones and the accepted proposals.  Null
    and empty texts have none.  ``with_text=False`` leaves the text out of the
    result.  The trees learn from practice examples and all strict spans.
    Columns of those names are replaced.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = documents.drop("strict_spans", "spans")
    strict = bare.withColumns({f"_{k}": _matches(whole, k) for k in KINDS}).withColumn(
        "_row", F.monotonically_increasing_id())
    good = [_examples(k, F.filter(f"_{k}", lambda s: s["good"]), whole) for k in KINDS]
    more = [_examples(k, _proposals(whole, k, F.col("_strict")), whole) for k in KINDS]
    staged = (strict.withColumn("_strict", F.concat(*good)).withColumn("_proposed", F.concat(*more))
              .drop(*[f"_{k}" for k in KINDS]))
    staged = materialise(spark, staged if with_text else staged.drop(text), "personal_data")
    model, thresholds = _fit(staged.select(F.inline("_strict")))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    result = staged.withColumn("strict_spans", F.transform("_strict", place))
    least = reduce(lambda rest, k: F.when(F.col("kind") == k, thresholds[k]).otherwise(rest), thresholds, F.lit(2.0))
    proposed = _features(staged.select("_row", F.inline("_proposed")))
    added = (model.transform(proposed).filter(vector_to_array("probability")[1] >= least)
             .groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_added"))
             .withColumn("_added", _apart(F.col("_added"))))
    return (result.join(added, "_row", "left")
            .withColumn("spans", F.when(F.col("_added").isNull(), F.col("strict_spans"))
                        .otherwise(F.sort_array(F.concat("strict_spans", "_added"))))
            .drop("_row", "_strict", "_proposed", "_added"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with each span of personal data replaced by the name of its kind in square brackets.

    Where spans overlap, the text they cover is replaced once, under the kind of the first.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    found = find_personal_data(documents, text)
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cover(state: Column, span: Column) -> Column:
        kept = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        new = F.array(kept, names[span["kind"]])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(ordered, start, cover, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("spans") > 0, clean).otherwise(F.col(text))).select(documents.columns)
