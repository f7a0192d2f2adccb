"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (one to three bytes) that
both contain. Some labelled texts serve as landmarks: a text is described by its
similarity to each, and a ridge regression for each language is fitted on that.
As the kernel is a product of presence vectors, landmarks and regressions
multiply out to one weight for each n-gram and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.llm import flat
from loomkit.llm.rows import packed, unpacked, written

#: What a text without any letter gets.
UNDETERMINED = "und"
#: Texts that are scored by one matrix product.
BLOCK = 128

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

#: Codes of n-grams by length: the bytes as a number, after the codes of longer ones.
_FIRST = {3: 0, 2: 1 << 24, 1: (1 << 24) + (1 << 16)}
_ALL_CODES = _FIRST[1] + 256


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # sorted codes of known n-grams
    weights: np.ndarray  # one row for each n-gram, one column for each language


def _codes(data: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The code of the n-gram at each byte; 0, as for three zero bytes, where a text ends before."""
    small = _LOWER[data].astype(np.uint32)
    out = np.full(len(data), _FIRST[n], np.uint32)
    for i in range(n):
        out[: len(data) - i] |= small[i:] << np.uint32(8 * (n - 1 - i))
    for i in range(1, n):
        short = offsets[1:] - i
        out[short[short >= 0]] = 0
    return out


class Presence:
    """Finds which known n-grams each text contains."""

    def __init__(self, grams: np.ndarray):
        self.count = len(grams)
        self.place = np.full(_ALL_CODES, self.count, np.uint16 if self.count < 1 << 16 else np.uint32)
        self.place[grams] = np.arange(self.count)

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), BLOCK):
            data, offsets = flat.flat_bytes(texts.slice(at, BLOCK))
            found = np.zeros((len(offsets) - 1, self.count + 1), bool)
            for n in (1, 2, 3):
                known = self.place[_codes(data, offsets, n)]
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    found[i, known[a:b]] = True
            yield found[:, :-1].astype(np.float32)


def _scaled(present: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, so that long texts are not nearer to everything."""
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def fit(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample: int = 400,
    landmarks: int = 48,
    ridge: float = 0.1,
    most_bytes: int = 100_000,
    most_texts: int = 4000,
) -> LanguageModel:
    """Learns from at most ``sample`` texts of each language, the first ``landmarks`` of which are landmarks.

    The sample is drawn by a hash of the texts, so it is the same on each run;
    texts of more than ``most_bytes`` bytes are not drawn. With many languages,
    each gets an equal share of ``most_texts`` texts, at least one, and fewer
    landmarks to match. These bounds keep the sample small enough for the Spark driver. Rows without text or language are
    left out. Without any labelled text, every prediction is undetermined.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang")).filter(
        (F.octet_length("text") <= most_bytes) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()
    )
    keyed = rows.withColumn("key", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    drawn = written(keyed.select("lang", "key").distinct().withColumn("rank", rank).filter(F.col("rank") <= sample))
    each = max(1, min(sample, most_texts // max(1, drawn.filter("rank = 1").count())))
    landmarks = max(1, landmarks * each // sample)
    found = keyed.join(F.broadcast(drawn.filter(F.col("rank") <= each)), ["lang", "key"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    known = found.toPandas().sort_values(["lang", "rank"])
    languages = sorted(known["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32))
    marks = known[known["rank"] <= landmarks]
    data, offsets = flat.flat_bytes(pa.array(marks["text"]))
    grams = np.unique(np.concatenate([_codes(data, offsets, n) for n in (1, 2, 3)]))
    grams = grams[grams > 0]
    presence = Presence(grams)
    x = _scaled(np.concatenate(list(presence.blocks(pa.array(known["text"]))))).astype(np.float64)
    z = x[(known["rank"] <= landmarks).to_numpy()]
    values, vectors = np.linalg.eigh(z @ z.T)
    solid = values > values[-1] * 1e-6
    root = vectors[:, solid] / np.sqrt(values[solid])
    described = x @ z.T @ root
    target = np.where(known["lang"].to_numpy()[:, None] == np.array(languages)[None], 1.0, -1.0)
    share = np.where(target > 0, 1 / (target > 0).sum(axis=0), 1 / np.maximum((target < 0).sum(axis=0), 1))
    solved = []
    for j in range(len(languages)):
        weighted = described * share[:, j : j + 1]
        solved.append(np.linalg.solve(weighted.T @ described + ridge * np.eye(described.shape[1]) / len(known), weighted.T @ target[:, j]))
    return LanguageModel(languages, grams, (z.T @ root @ np.stack(solved, axis=1)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to each row, from its whole text alone.

    A null text, an empty one and one without any letter are undetermined
    ("und") with score 0. Ties go to the first language in alphabetical order.
    Input columns with the name of a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        presence = Presence(model.grams)
        for texts in parts:
            scores = [_scaled(block) @ model.weights for block in presence.blocks(texts)]
            scores = np.concatenate(scores) if scores else np.zeros((0, len(model.languages)))
            best = pa.array(model.languages, pa.string()).take(pa.array(scores.argmax(axis=1)))
            share = np.clip((scores.max(axis=1) + 1) / 2, 0, 1).astype("f8")
            yield pa.StructArray.from_arrays([best, pa.array(share)], ["lang_pred", "score"])

    rows = packed(docs, text=text)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unpacked(rows.select("row", nothing.alias("found")).select("row", "found.*"), "lang_pred", "score")
    found = rows.select("row", lettered.alias("lettered"), score("text").alias("found"))
    return unpacked(found.select("row", F.when(F.col("lettered"), F.col("found")).otherwise(nothing).alias("found")).select("row", "found.*"), "lang_pred", "score")
