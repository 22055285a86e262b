"""Toxicity scores from a linear-chain conditional random field over the words of a text.

Only whole texts are labelled, so the words of a bounded sample of labelled texts get their labels
first: in a toxic text, a word counts as toxic if it is far more common in toxic texts than in others.
A two-state chain is then fitted to these labelled words. In any text, the forward-backward pass
gives each word's marginal chance of being toxic; words above one half are the offending spans, and
the expected number of toxic words, calibrated on the sample, becomes the text's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stocklens.llm.batches import in_pieces
from stocklens.llm.languages import held_out

SAMPLE_TEXTS = 10_000
SAMPLE_CHARS = 8_000_000
LEAST_ODDS_RATIO = 15.0
STEPS = 40
PRIOR_PRECISION = 0.1
RESULT = (
    T.StructType()
    .add("score", T.DoubleType())
    .add("spans", T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())))
)


@dataclass
class ToxicityModel:
    """Weights of the chain: per known word, for other words, per pair of states; and the calibration."""

    words: dict[str, float]
    other: float
    transitions: np.ndarray
    calibration: np.ndarray


def _plain(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return re.sub(r"^[\W_]+|[\W_]+$", "", word.lower())


def _tokens(texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Codes of the words of all texts, the plain distinct words, and the bounds of each text."""
    cut = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
    written = cut.flatten().dictionary_encode()
    plain, words = pd.factorize(np.array([_plain(w) for w in written.dictionary.to_pylist()], object))
    codes = plain[written.indices.to_numpy()].astype(np.int64)
    keep = np.array([w != "" for w in words], bool)[codes]
    before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], list(words), before[cut.offsets.to_numpy()]


def _places(text: str) -> list[dict[str, int]]:
    """Start and end of each word of a text, as ``_tokens`` counts them."""
    places, end = [], 0
    for word in pc.utf8_split_whitespace(pa.array([text], pa.large_string()))[0].as_py():
        start = text.index(word, end)
        end = start + len(word)
        if _plain(word):
            places.append({"start": start, "end": end})
    return places


def marginals(emission: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of state 1 at each word, and expected counts of the state pairs, over all texts.

    Forward and backward messages are kept as odds of state 1, and the words at one position of all
    texts are handled together. The longest texts come first, so those still running are a prefix.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    a = np.exp(transitions)
    odds = np.exp(np.clip(emission, -50, 50))
    forward, backward = odds.copy(), np.ones(len(odds))
    for t in range(1, len(running)):
        here = starts[: running[t]] + t
        f = forward[here - 1]
        forward[here] *= (a[0, 1] + a[1, 1] * f) / (a[0, 0] + a[1, 0] * f)
    for t in range(len(running) - 1, 0, -1):
        here = starts[: running[t]] + t
        b = backward[here] * odds[here]
        backward[here - 1] = (a[1, 0] + a[1, 1] * b) / (a[0, 0] + a[0, 1] * b)
    both = forward * backward
    followed = np.ones(len(odds), bool)
    followed[bounds[1:][np.diff(bounds) > 0] - 1] = False
    at = np.flatnonzero(followed)
    f, b = forward[at], backward[at + 1] * odds[at + 1]
    pairs = np.stack([np.full(len(at), a[0, 0]), a[0, 1] * b, a[1, 0] * f, a[1, 1] * f * b])
    return both / (1 + both), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _expected(chances: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(chances)])[bounds]
    return np.log(np.maximum(np.diff(sums), 0) + 1e-3)


def _fitting(lengths: DataFrame, most_chars: int) -> DataFrame:
    """The doc_id values of a bounded sample (doc_id, n) whose texts fit together, in hash order."""
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    alone = lengths.groupBy("doc_id").agg(F.sum("n").alias("n")).where(F.col("n") <= most_chars // 100)
    return alone.withColumn("through", F.sum("n").over(order)).where(F.col("through") <= most_chars).select("doc_id")


def telling_words(codes: np.ndarray, text_of: np.ndarray, toxic: np.ndarray, n_words: int) -> np.ndarray:
    """Marks the words that are so much more common in toxic texts that chance does not explain it.

    A word counts once for each word it follows, so that copies of a text add nothing. The log
    likelihood ratio must outweigh the number of words that are tried.
    """
    before = np.concatenate([[n_words], codes[:-1]]) if len(codes) else codes
    seen = np.unique((codes * (n_words + 1) + before) * 2 + toxic[text_of])
    in_toxic, word = seen % 2 == 1, seen // 2 // (n_words + 1)
    n0, n1 = (np.bincount(word[part], minlength=n_words) for part in (~in_toxic, in_toxic))
    share = (in_toxic.sum() + 0.5) / (len(seen) + 1)
    own = n1 / np.maximum(n0 + n1, 1)
    ratio = n1 * np.log(np.maximum(own, 1e-9) / share) + n0 * np.log(np.maximum(1 - own, 1e-9) / (1 - share))
    odds = (n1 + 0.5) / (n0 + 0.5) * (1 - share) / share
    return (odds >= LEAST_ODDS_RATIO) & (ratio >= np.log(max(n_words, 1)) + 1)


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Labels the words of labelled texts, fits the chain by gradient ascent and calibrates the score."""
    codes, words, bounds = _tokens(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    telling = telling_words(codes, text_of, toxic, len(words))
    # Words that do not tell share one weight.
    feature = np.where(telling, np.cumsum(telling), 0)[codes]
    weights, transitions = np.zeros(int(telling.sum()) + 1), np.zeros((2, 2))

    # The chain learns from the toxic texts and as many others.
    chosen = (toxic == 1) | (np.cumsum(toxic == 0) <= max(toxic.sum(), 10))
    own, own_text = feature[chosen[text_of]], text_of[chosen[text_of]]
    own_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[chosen])])
    states = ((own > 0) & (toxic[own_text] == 1)).astype(np.int64)
    followed = own_text[1:] == own_text[:-1]
    observed = np.bincount((states[:-1] * 2 + states[1:])[followed], minlength=4).reshape(2, 2)
    observed_on = np.bincount(own, states, len(weights))
    for _ in range(STEPS):
        chances, pairs = marginals(weights[own], own_bounds, transitions)
        curvature = np.bincount(own, chances * (1 - chances), len(weights)) + PRIOR_PRECISION
        step = (observed_on - np.bincount(own, chances, len(weights)) - PRIOR_PRECISION * weights) / curvature
        weights += np.clip(0.5 * step, -1, 1)
        step = (observed - pairs - PRIOR_PRECISION * transitions) / (pairs + 1)
        transitions += np.clip(0.3 * step, -0.5, 0.5)
        transitions[0, 0] = 0  # the scale of the four is free

    evidence = np.stack([np.ones(len(texts)), _expected(marginals(weights[feature], bounds, transitions)[0], bounds)])
    calibration = np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(calibration @ evidence, -30, 30)))
        hessian = (evidence * chance * (1 - chance)) @ evidence.T + 0.01 * np.eye(2)
        calibration += np.linalg.solve(hessian, evidence @ (toxic - chance) - 0.01 * calibration)
    known = {words[i]: weights[k] for k, i in enumerate(np.flatnonzero(telling).tolist(), 1)}
    return ToxicityModel(known, float(weights[0]), transitions, calibration)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS
) -> ToxicityModel | None:
    """Fits a model to labelled texts: at most ``sample``, with ``sample_chars`` characters in all.

    ``labels`` has doc_id and toxic (0 or 1). Texts are taken in the order of a hash of their doc_id,
    without those that alone take over a hundredth of the characters. Held-out documents are never used. One task fits the model to
    the sorted texts, and only its weights reach the driver. None if there is no labelled text.
    """
    chosen = (
        labels.where(~held_out() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    found = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    fitting = _fitting(found.select("doc_id", F.length("text").alias("n")), sample_chars)
    texts = found.join(F.broadcast(fitting), "doc_id").select("text", "toxic")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        # The model depends on the order of its texts, so that is fixed; a text counts once.
        rows = rows.assign(turn=pd.util.hash_array(rows["text"].to_numpy(object), categorize=False))
        rows = rows.sort_values(["turn", "text", "toxic"], ascending=[True, True, False]).drop_duplicates("text")
        if len(rows):
            model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(int))
            yield pd.DataFrame(
                {
                    "words": [list(model.words)],
                    "weights": [[*model.words.values(), model.other]],
                    "chain": [[*model.transitions.ravel(), *model.calibration]],
                }
            )

    found = texts.repartition(1).mapInPandas(fitted, "words array<string>, weights array<double>, chain array<double>").collect()
    if not found:
        return None
    words, weights, chain = found[0]
    return ToxicityModel(
        dict(zip(words, weights)), weights[-1], np.array(chain[:4]).reshape(2, 2), np.array(chain[4:])
    )


def score_texts(texts: list[str], model: ToxicityModel) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
    """Score and offending spans of each text."""
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    codes, words, bounds = _tokens(texts)
    weights = np.array([model.words.get(w, model.other) for w in words], float)
    chances, _ = marginals(weights[codes] if len(words) else np.empty(0), bounds, model.transitions)
    scores = 1 / (1 + np.exp(-(model.calibration[0] + model.calibration[1] * _expected(chances, bounds))))
    for i in np.unique(np.searchsorted(bounds, np.flatnonzero(chances >= 0.5), side="right") - 1).tolist():
        places = _places(texts[i])
        for k in np.flatnonzero(chances[bounds[i] : bounds[i + 1]] >= 0.5).tolist():
            spans[i].append(places[k])
    return scores, spans


def toxicity(text: Column | str, model: ToxicityModel | None) -> Column:
    """Struct of a text's score (0 to 1) and its offending spans, in code points, end exclusive.

    A null or empty text has no toxic words and gets the score of a text without any; without a
    model every score is 0.
    """

    @F.pandas_udf(RESULT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if model is None:
                yield pd.DataFrame({"score": np.zeros(len(batch)), "spans": [[] for _ in batch]})
                continue
            scored_pieces = [score_texts(piece, model) for piece in in_pieces(batch)]
            scores = np.concatenate([np.empty(0), *(scores for scores, _ in scored_pieces)])
            yield pd.DataFrame({"score": scores, "spans": [found for _, spans in scored_pieces for found in spans]})

    return scored(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    model = learn_toxicity(docs, labels)
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.spans",
    )
