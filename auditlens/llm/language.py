"""Language identification with a linear-chain conditional random field.

Every word of a text is labelled with a language. A word speaks for a language
by its affixes, its letter n-grams and the lexicons it is in; the words around
it speak through learned transitions. Forward-backward gives each word's
probabilities, so a text that switches languages is labelled word by word, and
the document's language is the one with the largest share.

The model is fitted on a bounded sample of labelled documents, whose runs of
words are strung together across languages so that switches can be learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.llm.batches import slices, with_columns
from auditlens.llm.common import ship_package

LETTERS = regex.compile(r"\p{L}+")
BUCKETS = 1 << 15
CHAIN = 128
LEXICON_WORDS = 300
WORDS_KEPT = 300_000
UNKNOWN = "und"


class Places(dict):
    """A number for each word met so far; words new since the last look are listed."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


@dataclass
class Model:
    languages: list[str]
    lexicons: list[frozenset[str]]
    weights: np.ndarray  # of each feature for each language; the last row is for padding
    moves: np.ndarray  # of each language after each language
    places: Places = field(default_factory=Places)
    scores: np.ndarray | None = None

    def forget(self) -> None:
        self.places, self.scores = Places(), np.zeros((0, len(self.languages)), np.float32)

    def features(self, words: list[str]) -> np.ndarray:
        """Affixes, letter n-grams and lexicons of words, as rows of the weights.

        Of a word of over 22 letters the first and the last 11 are read.
        """
        padding = len(self.weights) - 1
        short = [w if len(w) <= 22 else w[:11] + w[-11:] for w in words]
        letters = np.array([f"<{w}>" for w in short], "U24").view(np.uint32).reshape(len(words), 24).astype(np.int64)
        ends = np.array([f"<{w}>"[:-5:-1] for w in short], "U4").view(np.uint32).reshape(len(words), 4).astype(np.int64)
        row = lambda parts, salt: np.where(
            parts[-1] > 0, (sum(x * f for x, f in zip(parts, (7919, 104729, 1299709, 15485863), strict=False)) + salt * 32452843) % 1000003 % BUCKETS, padding
        )
        rows = [row([letters[:, i] for i in range(n)], n) for n in (2, 3, 4)] + [row([ends[:, i] for i in range(n)], n + 3) for n in (2, 3, 4)]
        rows += [row([letters[:, i + k] for k in range(3)], 1) for i in range(22)]
        rows += [np.array([BUCKETS + k if w in lexicon else padding for w in words]) for k, lexicon in enumerate(self.lexicons)]
        return np.stack(rows, 1)

    def emissions(self, words: list[str]) -> np.ndarray:
        """What each word says for each language; distinct words are scored once per worker."""
        if self.scores is None or len(self.places) > WORDS_KEPT:
            self.forget()
        found = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        new, self.places.new = self.places.new, []
        for at in range(0, len(new), 20_000):
            scored = self.weights[self.features(new[at : at + 20_000])].sum(1, dtype=np.float32)
            self.scores = np.concatenate([self.scores, scored])
        return self.scores[found]


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, moves: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Probabilities of each label (chain, place, label) and, if wanted, of each move summed over all places.

    ``emissions`` is padded to the longest chain; places after a chain's end are 0.
    """
    chains, longest, labels = emissions.shape
    step = np.exp(moves - moves.max())
    local = np.exp(emissions - emissions.max(2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, longest):
        x = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = x / x.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        x = (behind[:, t + 1] * local[:, t + 1]) @ step.T
        behind[:, t] = np.where((lengths > t + 1)[:, None], x / x.sum(1, keepdims=True), 1.0)
    inside = np.arange(longest) < lengths[:, None]
    found = ahead * behind
    found *= (inside / found.sum(2))[:, :, None]
    if not count_moves:
        return found, None
    pairs = ahead[:, :-1, :, None] * step * (behind[:, 1:] * local[:, 1:])[:, :, None, :]
    pairs *= (inside[:, 1:] / np.maximum(pairs.sum((2, 3)), 1e-30))[:, :, None, None]
    return found, pairs.sum((0, 1))


def fit(samples: dict[str, list[list[str]]], steps: int = 400, seed: int = 5) -> Model:
    """Fit the field on lists of words by language, by gradient ascent on chains of 32 words."""
    languages = sorted(samples)
    counts = {k: Counter(w for words in samples[k] for w in words) for k in languages}
    lexicons = [frozenset(w for w, _ in sorted(counts[k].items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS]) for k in languages]
    labels = len(languages)
    model = Model(languages, lexicons, np.zeros((BUCKETS + labels + 1, labels)), np.zeros((labels, labels)))
    random = np.random.default_rng(seed)
    words = sorted(set().union(*counts.values()))
    place = {word: k for k, word in enumerate(words)}
    rows = model.features(words)
    streams = [np.array([place[w] for part in samples[k] for w in part]) for k in languages]
    size, length = 64, 32
    squares, move_squares = np.full(model.weights.shape, 1e-2), np.full(model.moves.shape, 1e-2)
    for _ in range(steps if labels > 1 else 0):
        truth = np.repeat(random.integers(0, labels, (size, length // 8)), 8, axis=1)
        truth = np.where(random.random((size, 1)) < 0.5, truth[:, :1], truth)
        starts = random.random((size, length // 8)).repeat(8, axis=1)
        chosen = np.empty((size, length), np.int64)
        for k, stream in enumerate(streams):
            at = (starts * len(stream)).astype(np.int64) + np.arange(length)
            chosen = np.where(truth == k, stream[at % len(stream)], chosen)
        active = rows[chosen]
        found, moved = forward_backward(model.weights[active].sum(2), np.full(size, length), model.moves, count_moves=True)
        wanted = np.eye(labels)[truth]
        slope = np.zeros_like(model.weights)
        np.add.at(slope, active.reshape(size * length, -1), ((wanted - found) / size).reshape(-1, 1, labels))
        slope[-1] = 0
        move_slope = (np.einsum("cti,ctj->ij", wanted[:, :-1], wanted[:, 1:]) - moved) / size
        squares += slope**2
        move_squares += move_slope**2
        model.weights += 0.2 * slope / np.sqrt(squares)
        model.moves += 0.2 * move_slope / np.sqrt(move_squares)
    return model


def sample_texts(df: DataFrame, text: str, language: str, documents: int, words: int) -> dict[str, list[list[str]]]:
    """At most ``documents`` labelled texts of each language, ``words`` words of each from a random place.

    The choice depends on the texts alone; of equal texts one is taken.
    """
    tokens = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}+"), F.lit(0))
    key = F.xxhash64(text)
    known = df.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(language).alias("language"), key.alias("key"), text)
    order = Window.partitionBy("language").orderBy("key")
    ranked = known.select("language", "key").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= documents)
    chosen = known.join(F.broadcast(ranked.drop("rank")), ["language", "key"])
    start = F.pmod("key", F.greatest(F.size("tokens") - words, F.lit(0)) + 1).cast("int") + 1
    cut = chosen.withColumn("tokens", tokens).select("language", "key", F.slice("tokens", start, words).alias("tokens"))
    rows = cut.dropDuplicates(["language", "key"]).collect()
    samples: dict[str, dict[int, list[str]]] = {}
    for row in sorted(rows, key=lambda r: (r["language"], r["key"])):
        samples.setdefault(row["language"], {})[row["key"]] = row["tokens"]
    return {k: list(v.values()) for k, v in samples.items()}


def train(df: DataFrame, text: str = "text", language: str = "lang", documents: int = 400, words: int = 200) -> Model:
    """Fit a model on a bounded sample of the rows that have a text and a language."""
    return fit(sample_texts(df, text, language, documents, words))


def label_texts(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language with the largest share of each text's words, and that share."""
    found = [LETTERS.findall(t.lower()) if t else [] for t in texts]
    counts = np.array([len(x) for x in found], np.int64)
    shares = np.zeros((len(texts), len(model.languages)))
    if counts.sum() and model.languages:
        emissions = model.emissions([word for x in found for word in x])
        chains = -(-counts // CHAIN)
        owner = np.repeat(np.arange(len(texts)), chains)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        first = (np.cumsum(counts) - counts)[owner] + number * CHAIN
        lengths = np.minimum(counts[owner] - number * CHAIN, CHAIN)
        for at in range(0, len(owner), 2000):
            part = slice(at, at + 2000)
            place = first[part, None] + np.arange(lengths[part].max())
            padded = emissions[np.minimum(place, len(emissions) - 1)]
            marginals, _ = forward_backward(padded, lengths[part], model.moves)
            np.add.at(shares, owner[part], marginals.sum(1))
    best = shares.argmax(1) if model.languages else np.zeros(len(texts), np.int64)
    score = shares[np.arange(len(texts)), best] / np.maximum(counts, 1) if model.languages else np.zeros(len(texts))
    names = [model.languages[b] if n and model.languages else UNKNOWN for b, n in zip(best, counts, strict=True)]
    return names, np.clip(score, 0.0, 1.0)


def identify(df: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from every whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model saw no labelled document. Columns of these names are replaced.
    """
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(model)
    dropped = set() if keep_text else {text}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = label_texts(sent.value, batch.column(batch.schema.get_field_index(text)).to_pylist())
            yield with_columns(batch, dropped, lang_pred=pa.array(names, pa.string()), score=pa.array(scores))
        sent.value.forget()  # the worker lives on and may do other work next

    fields = [f for f in df.schema.fields if f.name not in dropped | {"lang_pred", "score"}]
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return df.mapInArrow(run, T.StructType([*fields, *new]))
