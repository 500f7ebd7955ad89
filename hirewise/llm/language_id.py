"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards and gives every byte a
probability for each language; a document's probabilities are their mean. Its
units are minimal gated units, which have one gate for both forgetting and
resetting. It is trained in numpy by backpropagation through time on a bounded
sample, then applied to every byte of every text inside the tasks.

Long texts are labelled in chunks that are read together with the bytes around
them. So memory stays bounded, and a text in several languages gives each its
share, where a network that reads on without end clings to the first one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CHUNK = 128  # bytes labelled in one go
AROUND = 24  # bytes read before and after a chunk, so that its first and last bytes are seen in context
WIDE = 1024  # chunks read side by side


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; fractions, circled digits and Roman numerals are none."""
    return any(map(str.isalpha, text))


class Direction:
    """One layer of minimal gated units; each byte value has its own input weights."""

    def __init__(self, rng: np.random.Generator, size: int):
        self.size = size
        self.inputs = rng.normal(0, 0.3, (256, 2 * size)).astype(np.float32)
        self.gate = rng.normal(0, size**-0.5, (size, size)).astype(np.float32)
        self.state = rng.normal(0, size**-0.5, (size, size)).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.gate, self.state]

    def run(self, read: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states (byte, text, unit) over ``read`` (byte, text)."""
        size = self.size
        states = np.empty((*read.shape, size), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        half_gate, half_inputs = 0.5 * self.gate, self.inputs * np.repeat(np.float32([0.5, 1]), size)
        for values, state in zip(read, states, strict=True):
            given = half_inputs.take(values, axis=0)
            f = h @ half_gate
            f += given[:, :size]
            np.tanh(f, out=f)  # the logistic function, as a hyperbolic tangent of half its argument
            f *= 0.5
            f += 0.5
            kept = f * h
            c = kept @ self.state
            c += given[:, size:]
            np.tanh(c, out=c)
            if trace is not None:
                trace.append((h, f, kept, c))
            np.subtract(c, h, out=state)
            state *= f
            state += h
            h = state
        return states

    def learn(self, read: np.ndarray, slopes: np.ndarray, trace: list) -> list[np.ndarray]:
        """Gradients of the weights, given those of the states."""
        grads = [np.zeros_like(w) for w in self.weights()]
        later = np.zeros_like(slopes[0])
        inputs = np.zeros((*read.shape, 2 * self.size), np.float32)
        for t in range(len(read) - 1, -1, -1):
            h, f, kept, c = trace[t]
            dh = slopes[t] + later
            dc = dh * f * (1 - c * c)
            back = dc @ self.state.T
            df = (dh * (c - h) + back * h) * f * (1 - f)
            later = dh * (1 - f) + back * f + df @ self.gate.T
            grads[1] += h.T @ df
            grads[2] += kept.T @ dc
            inputs[t] = np.concatenate((df, dc), axis=1)
        np.add.at(grads[0], read.ravel(), inputs.reshape(-1, 2 * self.size))
        return grads


class ByteTagger:
    """Labels every byte of a text with language probabilities."""

    def __init__(self, languages: list[str], size: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.size = languages, size
        self.forth, self.back = Direction(rng, size), Direction(rng, size)
        self.out = rng.normal(0, 0.1, (2 * size, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def label(self, read: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (byte, text, language) for ``read`` (byte, text), and both directions' states."""
        forth, back = self.forth.run(read, traces[0]), self.back.run(read[::-1], traces[1])[::-1]
        chances = forth @ self.out[: self.size]
        chances += back @ self.out[self.size :]
        chances += self.bias
        np.exp(chances, out=chances)
        chances /= chances @ np.ones((len(self.languages), 1), np.float32)
        return chances, forth, back

    def train(self, texts: list[bytes], labels: list[int], steps: int = 400, batch: int = 96, length: int = 48) -> None:
        """Adam on the mean log-loss of all bytes, over random stretches of random texts."""
        rng = np.random.default_rng(1)
        by_label = [[t for t, k in zip(texts, labels, strict=True) if k == own] for own in range(len(self.languages))]
        weights = [*self.forth.weights(), *self.back.weights(), self.out, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            wanted = rng.integers(0, len(by_label), batch)
            read = np.full((length, batch), 32, np.uint8)
            for i, own in enumerate(wanted):
                text = by_label[own][rng.integers(0, len(by_label[own]))]
                at = rng.integers(0, max(1, len(text) - length + 1))
                part = np.frombuffer(text[at : at + length], np.uint8)
                read[: len(part), i] = part
            traces = ([], [])
            chances, *states = self.label(read, traces)
            chances[:, np.arange(batch), wanted] -= 1
            slope = chances / (length * batch)
            back = slope @ self.out.T
            grads = [
                *self.forth.learn(read, back[:, :, : self.size], traces[0]),
                *self.back.learn(read[::-1], back[::-1, :, self.size :], traces[1]),
                np.concatenate([np.tensordot(s, slope, ((0, 1), (0, 1))) for s in states]),
                slope.sum(axis=(0, 1)),
            ]
            rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(weights, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text."""
        sizes = np.array([len(t) for t in texts])
        joined = np.frombuffer(b"".join(texts), np.uint8)
        chunks = np.maximum(-(-sizes // CHUNK), 1)
        first = np.cumsum(chunks) - chunks
        own = np.repeat(np.arange(len(texts)), chunks)
        start = (np.arange(len(own)) - first[own]) * CHUNK
        stop = np.minimum(start + CHUNK, sizes[own])
        low, high = np.maximum(start - AROUND, 0), np.minimum(stop + AROUND, sizes[own])
        begins = (np.cumsum(sizes) - sizes)[own]  # where each chunk's text begins in joined
        sums = np.zeros((len(own), len(self.languages)))
        # Only chunks of one length are read side by side, so none is padded and a
        # text's result does not depend on its neighbours.
        for length in np.unique(high - low):
            alike = np.flatnonzero(high - low == length)
            for i in range(0, len(alike), WIDE):
                part = alike[i : i + WIDE]
                at = low[part] + np.arange(length)[:, None]
                chances = self.label(joined[begins[part] + at])[0]
                chances *= ((at >= start[part]) & (at < stop[part]))[:, :, None]
                sums[part] = chances.sum(axis=0)
        totals = np.add.reduceat(sums, first, axis=0)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def language_sample(
    labelled: DataFrame, key: str, text: str, lang: str, most: int = 400, chars: int = 2000
) -> list[tuple[str, str]]:
    """At most ``most`` (language, stretch of ``chars`` characters) for each language, picked by key hash."""
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = known.groupBy(F.col(lang).alias("lang")).count().collect()  # a row per language
    if not counts:
        return []
    draw = F.xxhash64(F.col(key), F.lit("language"))
    chance = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], 2.0 * most / r["count"])])
    likely = known.where(F.pmod(draw, F.lit(1 << 30)) < F.element_at(chance, F.col(lang)) * (1 << 30))
    start = F.pmod(draw, F.greatest(F.char_length(text) - chars, F.lit(0)) + 1) + 1
    part = F.col(text).substr(start.cast("int"), F.lit(chars))
    parts = likely.select(F.col(lang).alias("lang"), draw.alias("draw"), part.alias("part"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "part"))
    return [(r["lang"], r["part"]) for r in parts.withColumn("turn", turn).where(f"turn <= {most}").collect()]


def identify_languages(
    docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = 400
) -> DataFrame:
    """Predict the language of every text of ``docs`` from texts with a known one in ``labelled``.

    Returns (``key``, ``lang_pred``, ``score``: the language's pooled
    probability), one row per row of ``docs``. The network is trained on ``most``
    stretches of text per language; every byte of every text is labelled.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if no labelled one has a letter. Repeated rows come back repeated. No
    documents give no rows.
    """
    sample = [(k, t.encode().lower()) for k, t in language_sample(labelled, key, text, lang, most) if has_letter(t)]
    languages = sorted({k for k, _ in sample})
    tagger = ByteTagger(languages)
    if len(languages) > 1:
        tagger.train([t for _, t in sample], [languages.index(k) for k, _ in sample])

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        read = texts[texts.map(lambda t: bool(t) and has_letter(t))]
        if len(read) and languages:
            chances = tagger.pooled([t.encode().lower() for t in read])
            out.loc[read.index, "lang_pred"] = np.array(languages, dtype=object)[chances.argmax(axis=1)]
            out.loc[read.index, "score"] = chances.max(axis=1)
        return out

    return docs.select(F.col(key), predict(F.col(text)).alias("found")).select(key, "found.*")
