"""Language identification with unigram piece models that sum over all segmentations.

The pieces are those of a fixed public vocabulary. Each language has its own
piece probabilities, and a word's probability in a language is the sum over
every way to cut it into pieces, computed with the forward algorithm. No single
segmentation is chosen, in training (expectation maximisation) or in scoring.

Only runs of letters count, in lower case, so digits, punctuation and shouting
carry no weight. Pieces never cross a word's start, so every distinct word of a
batch is scored once, for all languages, with array operations over all words.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from building_analytics.llm.arrow_tasks import distinct_words, map_slices

#: Result for texts without a letter.
UNDETERMINED = "und"
MARK = "▁"
#: The fit reads letter runs in stretches of this many characters. Scoring does not cut them.
STRETCH = 48
#: Probability of a character that no piece covers, in any language.
UNKNOWN = 1e-6
#: Distinct letter runs scored together, and characters in them.
WORDS_AT_ONCE, CHARS_AT_ONCE = 20_000, 1 << 20
#: Steps after which the running probabilities of long letter runs are scaled back, so that they never vanish.
_RESCALED = 16
#: A text is in no known language if its letters are this many times less likely (in logarithms) than those of the fit.
STRANGE = 2.75
#: What a short text may lose besides, about as much as one letter that no piece covers.
_ALLOWANCE = 14.0
_NO_LETTERS = regex.compile(r"[^\p{L}\n]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Piece hashes in ascending order, the longest piece, and probabilities (pieces by languages).

    ``typical`` is the mean log probability of a letter in the texts of the fit, each in its own language.
    """

    languages: list[str]
    hashes: np.ndarray
    longest: int
    probability: np.ndarray
    typical: float = 0.0


def vocabulary(model_file: str) -> list[str]:
    """Ordinary pieces (no control, unknown or byte pieces) of a SentencePiece model, in lower case."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({model.id_to_piece(i).lower() for i in plain})


def _grid(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words (one row each, zero-padded) and their lengths."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    wide = int(lengths.max(initial=0))
    codes = np.frombuffer("".join(w.ljust(wide, "\0") for w in words).encode("utf-32-le"), dtype="<u4")
    return codes.reshape(len(words), wide).astype(np.uint64), lengths


def _piece_hashes(pieces: list[str]) -> np.ndarray:
    codes, lengths = _grid(pieces)
    value = np.zeros(len(pieces), np.uint64)
    for i in range(codes.shape[1]):
        value = np.where(i < lengths, (value + codes[:, i]) * _BASE, value)
    return value


class _Lattice:
    """Every piece that occurs in each of some words, by its end and length."""

    def __init__(self, words: list[str], hashes: np.ndarray, longest: int):
        self.codes, lengths = _grid(words)
        order = np.argsort(-lengths, kind="stable")
        self.order, self.codes, self.lengths = order, self.codes[order], lengths[order]
        self.edges: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(self.codes.shape[1] + 1)]
        for start in range(self.codes.shape[1]):
            alive = int(np.searchsorted(-self.lengths, -start, side="left"))
            value = np.zeros(alive, np.uint64)
            for end in range(start + 1, min(start + longest, self.codes.shape[1]) + 1):
                alive = int(np.searchsorted(-self.lengths, -end, side="right"))
                value = (value[:alive] + self.codes[:alive, end - 1]) * _BASE
                piece = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                found = np.flatnonzero(hashes[piece] == value)
                if len(found):
                    self.edges[end].append((start, found, piece[found]))

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Probability of every prefix, summed over its segmentations: array (position, word, language)."""
        wide, languages = self.codes.shape[1], probability.shape[1]
        alpha = np.zeros((wide + 1, len(self.lengths), languages))
        alpha[0] = 1
        for end in range(1, wide + 1):
            alive = int(np.searchsorted(-self.lengths, -end, side="right"))
            alpha[end, :alive] = alpha[end - 1, :alive] * UNKNOWN
            for start, rows, piece in self.edges[end]:
                alpha[end, rows] += alpha[start, rows] * probability[piece]
        return alpha

    def totals(self, alpha: np.ndarray) -> np.ndarray:
        return alpha[self.lengths, np.arange(len(self.lengths))]

    def expected_counts(self, probability: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, over all segmentations of words that occur ``weight`` times."""
        alpha = self.forward(probability)
        beta = np.zeros_like(alpha)
        beta[self.lengths, np.arange(len(self.lengths))] = weight[self.order] / self.totals(alpha)
        counts = np.zeros_like(probability)
        for end in range(self.codes.shape[1], 0, -1):
            for start, rows, piece in self.edges[end]:
                back = beta[end, rows] * probability[piece]
                np.add.at(counts, piece, alpha[start, rows] * back)
                beta[start, rows] += back
            alive = int(np.searchsorted(-self.lengths, -end, side="right"))
            beta[end - 1, :alive] += beta[end, :alive] * UNKNOWN
        return counts


def letter_runs(words: list[str], stretch: int | None = None) -> list[list[str]]:
    """Lower-case letter runs of each word, marked at their start; with ``stretch``, in parts of at most that length."""
    lines = _NO_LETTERS.sub(" ", unicodedata.normalize("NFC", "\n".join(words).lower())).split("\n")
    if stretch is None:
        return [[MARK + run for run in line.split()] for line in lines]
    return [[(MARK + run)[i : i + stretch] for run in line.split() for i in range(0, len(run) + 1, stretch)] for line in lines]


def run_scores(runs: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of each letter run in each language, summed over all its segmentations.

    The forward algorithm goes through all runs at once. It keeps the hashes and the prefix
    probabilities of the last positions only, as many as the longest piece has characters.
    """
    codes, lengths = _grid(runs)
    order = np.argsort(-lengths, kind="stable")
    codes, lengths = codes[order], lengths[order]
    width, languages = model.longest, len(model.languages)
    value = np.zeros((width, len(runs)), np.uint64)  # hash from each of the last starts up to here
    prefix = np.zeros((width, len(runs), languages))  # probability up to each of these starts
    scale, out = np.zeros(len(runs)), np.empty((len(runs), languages))
    reached = np.ones((len(runs), languages))
    for end in range(1, codes.shape[1] + 1):
        alive = int(np.searchsorted(-lengths, -end, side="right"))
        newest = (end - 1) % width
        value[newest, :alive] = 0
        prefix[newest, :alive] = reached[:alive]
        starts = min(end, width)
        value[:starts, :alive] = (value[:starts, :alive] + codes[:alive, end - 1]) * _BASE
        piece = np.minimum(np.searchsorted(model.hashes, value[:starts, :alive]), len(model.hashes) - 1)
        reached[:alive] *= UNKNOWN
        start, row = np.nonzero(model.hashes[piece] == value[:starts, :alive])
        gained = prefix[start, row] * model.probability[piece[start, row]]
        for language in range(languages):
            reached[:alive, language] += np.bincount(row, gained[:, language], alive)
        if end % _RESCALED == 0:
            factor = reached[:alive].max(axis=1)
            prefix[:, :alive] /= factor[:, None]
            reached[:alive] /= factor[:, None]
            scale[:alive] += np.log(factor)
        over = int(np.searchsorted(-lengths, -end, side="left"))
        if over < alive:
            with np.errstate(divide="ignore"):
                out[order[over:alive]] = np.log(reached[over:alive]) + scale[over:alive, None]
    return out


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of each word (rows) in each language (columns), then the word's number of letter runs and their characters."""
    scores = np.zeros((len(words), len(model.languages) + 2))
    runs: dict[str, int] = {}
    owner, place = [], []
    for i, parts in enumerate(letter_runs(words)):
        for run in parts:
            owner.append(i)
            place.append(runs.setdefault(run, len(runs)))
    names, of_run = list(runs), np.ones((len(runs), scores.shape[1]))
    sizes = np.array([len(r) for r in names], dtype=np.int64)
    of_run[:, -1] = sizes
    by_length = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(names) and model.languages:
        stop = min(at + WORDS_AT_ONCE, len(names))
        while stop > at + 1 and (stop - at) * sizes[by_length[stop - 1]] > CHARS_AT_ONCE:
            stop = (at + stop) // 2
        some = by_length[at:stop]
        of_run[some, :-2] = run_scores([names[i] for i in some], model)
        at = stop
    for column in range(scores.shape[1]):
        scores[:, column] = np.bincount(owner, of_run[place, column], len(words)) if owner else 0
    return scores


def train(
    labelled: DataFrame,
    model_file: str,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 600,
    words_per_language: int | None = 20_000,
    rounds: int = 4,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit piece probabilities for every language in ``lang_col``.

    The fit uses at most ``texts_per_language`` texts of each language, chosen by
    a hash of the row number, and of these the ``words_per_language`` most frequent distinct words (None:
    all of them); this bounds what reaches the driver. Rows without a language or text are ignored.
    Without any labelled text the model knows no language.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    shares = known.groupBy("lang").agg((F.lit(2.0 * texts_per_language) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = known.withColumn("draw", draw).join(F.broadcast(shares), "lang").filter("draw < share")
    sample = drawn.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    words = sample.filter(F.col("place") <= texts_per_language).select(
        "lang", F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")
    )
    counted = words.filter("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    top = Window.partitionBy("lang").orderBy(F.col("n").desc(), "word")
    rows = counted.withColumn("place", F.row_number().over(top)).filter(F.lit(True) if words_per_language is None else F.col("place") <= words_per_language)
    rows = rows.select("lang", "word", "n").collect()
    languages = sorted({r["lang"] for r in rows})
    pieces = vocabulary(model_file)
    hashes = np.unique(_piece_hashes(pieces))
    longest = max(map(len, pieces))
    fitted = []
    likelihood = letters = 0.0
    for lang in languages:
        own = [r for r in rows if r["lang"] == lang]
        runs = [(part, r["n"]) for r, parts in zip(own, letter_runs([r["word"] for r in own], STRETCH)) for part in parts]
        lattice = _Lattice([part for part, _ in runs], hashes, longest)
        weight = np.array([n for _, n in runs], dtype=float)[:, None]
        p = np.full((len(hashes), 1), 1 / len(hashes))
        for _ in range(rounds):
            counts = lattice.expected_counts(p, weight) + smoothing
            p = counts / counts.sum()
        fitted.append(p[:, 0])
        likelihood += float(weight[lattice.order, 0] @ np.log(lattice.totals(lattice.forward(p))[:, 0]))
        letters += float(weight[lattice.order, 0] @ lattice.lengths)
    probability = np.stack(fitted, axis=1) if fitted else np.empty((len(hashes), 0))
    return LanguageModel(languages, hashes, longest, probability, likelihood / max(letters, 1.0))


def judge(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best language (its number), its probability, whether there is any letter, and whether the letters fit the language, for each text."""
    counts, codes, words = distinct_words(texts)
    scores = word_scores(words.to_pylist(), model)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.stack([np.bincount(owner, column[codes], len(counts)) for column in scores.T], axis=1)
    total, lettered, letters = total[:, :-2], total[:, -2] > 0, total[:, -1]
    if not model.languages:
        return np.zeros(len(total), int), np.zeros(len(total)), lettered, lettered
    most = total.max(axis=1)
    share = 1 / np.exp(total - most[:, None]).sum(axis=1)
    return total.argmax(axis=1), share, lettered, most >= STRANGE * model.typical * letters - _ALLOWANCE


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` of every row of ``docs``.

    ``score`` is the probability of the language among the known ones, each
    taken as equally likely beforehand. A NULL text, one without a letter, and
    any text under a model that knows no language is ``und`` with score 0.
    Repeated rows are kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        best, share, lettered, _ = judge(batch.column("text"), known)
        sure = lettered & bool(known.languages)
        labels = pa.array([*known.languages, UNDETERMINED]).take(pa.array(np.where(sure, best, len(known.languages))))
        return pa.RecordBatch.from_arrays([batch.column(0), labels, pa.array(np.where(sure, share, 0.0))], ["id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return map_slices(source, step, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """Rows of ``docs`` in a language of the model, with all their columns; ``lang_col`` gets that language.

    Texts that are NULL or have no letter go, and those whose letters are far less likely than in the texts of the fit, as in other
    languages and in junk. How sure the choice between the languages is does not matter: short
    texts often fit several. A model that knows no language rejects only texts without a letter and names none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        best, _, lettered, fits = judge(batch.column(text_col), known)
        if lang_col and known.languages:
            place = batch.schema.get_field_index(lang_col)
            batch = batch.set_column(place, batch.schema.field(place), pa.array(known.languages).take(pa.array(best)).cast(batch.schema.field(place).type))
        return batch.filter(pa.array(lettered & fits))

    return map_slices(docs, step, docs.schema, text_col)
