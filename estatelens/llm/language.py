"""Language of texts from piece probabilities, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut the word
into pieces, which a forward pass over its letters gives without listing them.
The probabilities are learned by expectation maximisation from labelled texts.
All sums are kept as logarithms, so words may have any length."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import text_of
from estatelens.session import ship_package

VOCABULARY_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
WORD_START = "▁"
# The probability of a letter outside the vocabulary, the same in all languages,
# so that such letters speak for none.
UNSEEN_LETTER = 1e-7
# The share of probability that is spread evenly over all pieces, seen or not.
EVEN_SHARE = 1e-3
_words = regex.compile(r"\p{L}+").findall


def read_pieces(path: str | None = None) -> tuple[str, ...]:
    """The vocabulary's pieces in lower case (default: in $TOKENIZER_DIR)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return tuple(sorted({p.lower() for p in pieces if _words(p.replace(WORD_START, "a"))}))


def letters_of(text: str) -> list[str]:
    """The words of a text in lower case: its runs of letters."""
    return _words(text.lower())


@dataclass(frozen=True)
class LanguageModel:
    """log_probability[i + 2] belongs to pieces[i], a column for each language.
    Row 0 is for what is no piece, row 1 for single letters outside the vocabulary."""

    pieces: tuple[str, ...]
    languages: tuple[str, ...]
    log_probability: np.ndarray


class PieceTable:
    """The rows of the pieces that words are made of."""

    def __init__(self, pieces: tuple[str, ...]):
        self.rows = {piece: i + 2 for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)

    def steps(self, words: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in words of equal length, in reading order: where each
        starts and ends, which words have one there, and their rows."""
        n, get, found = len(words[0]), self.rows.get, []
        for at in range(n):
            found.append((at, at + 1, np.arange(len(words)), np.array([get(w[at], 1) for w in words])))
            for end in range(at + 2, min(at + self.longest, n) + 1):
                rows = np.array([get(w[at:end], 0) for w in words])
                (which,) = rows.nonzero()
                if len(which):
                    found.append((at, end, which, rows[which]))
        return found


def _forward(n: int, n_words: int, steps: list, log_probability: np.ndarray) -> np.ndarray:
    """The log of the summed probability of all segmentations up to each letter."""
    reached = np.full((n + 1, n_words, log_probability.shape[1]), -np.inf)
    reached[0] = 0
    for at, end, which, rows in steps:
        reached[end, which] = np.logaddexp(reached[end, which], reached[at, which] + log_probability[rows])
    return reached


def _by_length(words: list[str]) -> dict[int, list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    return groups


def fit_pieces(texts: dict[str, list[str]], pieces: tuple[str, ...], rounds: int = 3) -> LanguageModel:
    """Learns the piece probabilities of each language from its texts."""
    languages, table = tuple(sorted(texts)), PieceTable(pieces)
    counts = [Counter(w for t in texts[lang] for w in letters_of(t)) for lang in languages]
    groups = []
    for same in _by_length([WORD_START + w for w in {w for c in counts for w in c}]).values():
        seen = np.array([[c[w[1:]] for c in counts] for w in same], float)
        groups.append((len(same[0]), table.steps(same), seen))
    probability = np.full((len(pieces) + 2, len(languages)), 1.0 / max(len(pieces), 1))
    for _ in range(rounds):
        probability[:2] = [[0.0], [UNSEEN_LETTER]]
        with np.errstate(divide="ignore"):
            logs = np.log(probability)
        expected = np.full_like(probability, 1e-9)
        for n, steps, seen in groups:
            before = _forward(n, len(seen), steps, logs)
            after = np.full_like(before, -np.inf)
            after[n] = 0
            for at, end, which, rows in reversed(steps):
                rest = logs[rows] + after[end, which]
                after[at, which] = np.logaddexp(after[at, which], rest)
                share = np.exp(before[at, which] + rest - before[n, which])
                np.add.at(expected, rows, share * seen[which])
        expected[:2] = 0
        probability = (1 - EVEN_SHARE) * expected / expected.sum(0) + EVEN_SHARE / max(len(pieces), 1)
    probability[:2] = [[0.0], [UNSEEN_LETTER]]
    with np.errstate(divide="ignore"):
        return LanguageModel(pieces, languages, np.log(probability))


def learn_languages(
    docs: DataFrame, pieces: tuple[str, ...], texts_per_language: int = 400
) -> LanguageModel:
    """A model from a bounded sample: of each value of lang, the
    `texts_per_language` documents with the smallest hashes of their ids.

    docs needs doc_id, text and lang; rows where one is null teach nothing."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    chosen = (
        known.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= texts_per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", "text").distinct().toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return fit_pieces(texts, pieces)


class LanguageScorer:
    """Scores texts; remembers the scores of up to `memory` words."""

    def __init__(self, model: LanguageModel, memory: int = 1_000_000):
        self.model = model
        self.memory = memory
        self.table = PieceTable(model.pieces)
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def _learn(self, words: list[str]) -> None:
        """Scores words that are not remembered yet, those of a length at once."""
        if len(self.place) + len(words) > self.memory:
            self.place, self.scores = {}, self.scores[:0]
        added = []
        for same in _by_length(words).values():
            started = [WORD_START + word for word in same]
            steps = self.table.steps(started)
            added.append(_forward(len(started[0]), len(same), steps, self.model.log_probability)[-1])
            for word in same:
                self.place[word] = len(self.place)
        self.scores = np.concatenate([self.scores, *added])

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        if not self.model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        found, some = [], 256
        for at in range(0, len(texts), some):
            worded = [letters_of(t) for t in texts[at : at + some]]
            if new := {w for words in worded for w in words if w not in self.place}:
                if len(self.place) + len(new) > self.memory:
                    new = {w for words in worded for w in words}
                self._learn(list(new))
            for words in worded:
                if not words:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = self.scores[[*map(self.place.__getitem__, words)]].sum(0)
                share = np.exp(total - total.max())
                best = int(share.argmax())
                found.append((self.model.languages[best], float(share[best] / share.sum())))
        return found


_SCORERS: dict[str, LanguageScorer] = {}


def _scorer(name: str, model: LanguageModel) -> LanguageScorer:
    """The scorer of this Python process; what it remembers serves all tasks."""
    if name not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[name] = LanguageScorer(model)
    return _SCORERS[name]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of docs: doc_id, lang (a learned value, or
    `und` for a text that is null or has no letter) and score (its probability
    among the learned languages, 0 for `und`).  The whole text counts; columns
    other than doc_id and text are ignored."""
    ship_package(docs.sparkSession)
    name = f"{id(model)}-{os.getpid()}-{model.log_probability.sum(1)[2:50].tobytes().hex()[:64]}"

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_scorer(name, model).predict(list(texts)), columns=["lang", "score"])

    found = docs.select("doc_id", predict(text_of("text")).alias("found"))
    return found.select("doc_id", "found.lang", "found.score")
