"""Language identification by unigram models of word pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of one fixed public
vocabulary.  A text's likelihood in a language is the product over its words
of the word's probability, and a word's probability sums every way to cut it
into pieces, so no single segmentation has to be right.  The language with the
highest posterior wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetyloom.llm import lattice
from safetyloom.llm.columns import schema_with
from safetyloom.llm.pieces import PieceMemo, byte_balanced, with_columns

#: Result for texts without any letter.
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: ASCII characters that are no letters separate words; others stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters_of(text: str) -> list[bytes]:
    """The lower-case words of ``text``, in UTF-8, without ASCII digits and punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()


def vocabulary_file(folder: str | None = None) -> bytes:
    """The piece vocabulary from the tokenizer folder, which ``TOKENIZER_DIR`` names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class LanguageModel:
    """Piece log probabilities per language over one vocabulary."""

    def __init__(self, model: bytes, languages: list[str], log_probs: np.ndarray):
        self.model, self.languages, self.log_probs = model, languages, log_probs
        self._memo: PieceMemo | None = None

    def __getstate__(self) -> tuple:
        return self.model, self.languages, self.log_probs

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _score_words(self, words: list[bytes]) -> list[bytes]:
        """Each word's log probability per language, as packed doubles."""
        vocabulary = lattice.load_vocabulary(self.model)
        packed = lattice.word_log_probs(vocabulary, self.log_probs, [w.decode("utf-8") for w in words]).tobytes()
        width = 8 * len(self.languages)
        return [packed[i:i + width] for i in range(0, len(packed), width)]

    def classify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior for each text; ``und`` with 0.0 where there is no letter."""
        if self._memo is None:
            self._memo = PieceMemo(self._score_words, limit=300_000)
        names, scores = [], []
        for start, end in byte_balanced(texts):
            words = [letters_of(t) if self.languages and t and _LETTER.search(t) else [] for t in texts[start:end]]
            known = self._memo.prepare(w for ws in words for w in ws)
            for ws in words:
                if not ws:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = np.frombuffer(b"".join([known[w] for w in ws])).reshape(len(ws), -1).sum(axis=0)
                posterior = np.exp(total - total.max())
                posterior /= posterior.sum()
                best = int(posterior.argmax())
                names.append(self.languages[best])
                scores.append(float(posterior[best]))
        return names, scores


def fit(labelled: DataFrame, model: bytes, text: str = "text", lang: str = "lang",
        most_documents: int = 2_000) -> LanguageModel:
    """Learn piece probabilities per language from at most ``most_documents`` labelled texts.

    The sample is the texts of lowest hash, so it does not depend on order or
    partitioning.  Rows without text or language are ignored.  Whole texts count, whatever their length:
    their words are counted per language in Spark, where one expectation step over their
    segmentations turns the counts into expected piece uses.
    """
    sample = (labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
              .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
              .orderBy(F.xxhash64("text"), "lang").limit(most_documents))
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                words = [w.decode("utf-8") for w in letters_of(t)]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "lang": pa.array([lang] * len(words), pa.string())})

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = lattice.load_vocabulary(shared.value)
        total = np.zeros((vocabulary.size + 1, len(languages)))
        for batch in batches:
            counts = np.zeros((len(batch), len(languages)))
            counts[np.arange(len(batch)), [languages.index(x) for x in batch["lang"].to_pylist()]] = batch["count"].to_numpy()
            total += lattice.expected_counts(vocabulary, vocabulary.prior()[:, None], batch["word"].to_pylist(), counts)
        pieces, columns = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(pieces), "language": pa.array(columns), "uses": pa.array(total[pieces, columns])})

    counted = sample.mapInArrow(split, "word string, lang string").groupBy("word", "lang").count()
    expected = np.zeros((lattice.load_vocabulary(model).size + 1, len(languages)))
    for row in counted.mapInArrow(uses, "piece long, language long, uses double").groupBy("piece", "language").agg(
            F.sum("uses").alias("uses")).collect():
        expected[row["piece"], row["language"]] = row["uses"]
    return LanguageModel(model, languages, lattice.estimate(expected))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score`` (the posterior, 0 to 1); columns of those names are replaced.

    Null, empty and letterless texts give ``und`` and 0.0.  Whole texts are read, whatever their length.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.classify(batch[text].to_pylist())
            yield with_columns(batch, lang_pred=pa.array(names, pa.string()), lang_score=pa.array(scores, pa.float64()))

    return documents.mapInArrow(run, schema_with(documents, lang_pred="string", lang_score="double"))
