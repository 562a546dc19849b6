"""Language identification in two steps: the family first, then the language within it.

A text is described by the frequencies of its three-byte runs.  Linear support vector machines
choose the family (one against the rest); within a family, where languages look alike, one machine
for each pair of languages votes.  All models are fitted on a bounded sample of labelled
documents and are small enough to travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insight_engine.llm import linear_svm
from insight_engine.llm.samples import even_sample

FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
"""ISO 639-1 codes by family.  A language that is not listed is a family of its own."""

UNKNOWN = "und"
FEATURES = 4096
SAMPLE_ROWS = 2400
"""Bound on the labelled documents used for fitting, shared equally by the languages."""

_NOT_LETTERS = bytes(32 if c < 128 and not chr(c).isalpha() else c for c in range(256))


def run_frequencies(texts: Iterable[str]) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed three-byte runs."""
    rows = []
    for text in texts:
        data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_NOT_LETTERS).split()) + b" "
        codes = np.frombuffer(data, np.uint8).astype(np.uint32)
        runs = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(
            0xC2B2AE3D) if len(codes) > 2 else np.zeros(1, np.uint32)
        counts = np.bincount((runs * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=FEATURES)
        rows.append(np.sqrt(counts / len(runs)))
    return np.array(rows, np.float32).reshape(-1, FEATURES)


@dataclass
class LanguageModel:
    languages: dict[str, list[str]]
    """Languages by family."""
    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score`` for each text: (``und``, 0) without a letter or without a model."""
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        known = texts.notna() & texts.map(lambda t: any(map(str.isalpha, t or ""))) & bool(self.languages)
        for at in range(0, int(known.sum()), 512):
            rows = texts[known].index[at:at + 512]
            out.loc[rows, ["lang_pred", "score"]] = self._choose(run_frequencies(texts[rows]))
        return out

    def _choose(self, x: np.ndarray) -> pd.DataFrame:
        x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
        names = list(self.languages)
        margins = np.array([x @ self.families[f] for f in names])
        family = margins.argmax(axis=0)
        sure = margins.max(axis=0)
        chosen = np.full(len(x), UNKNOWN, object)
        for i, name in enumerate(names):
            mine = np.flatnonzero(family == i)
            members = self.languages[name]
            votes = np.zeros((len(members), len(mine)))
            for a, b in combinations(range(len(members)), 2):
                margin = x[mine] @ self.pairs[members[a], members[b]]
                votes[a] += np.tanh(margin)
                votes[b] -= np.tanh(margin)
                votes[a] += margin > 0
                votes[b] += margin <= 0
            best = votes.argmax(axis=0)
            chosen[mine] = np.array(members, object)[best]
            if len(members) > 1 and len(mine):
                second = np.sort(votes, axis=0)[-2]
                sure[mine] = np.minimum(sure[mine], votes.max(axis=0) - second)
        return pd.DataFrame({"lang_pred": chosen, "score": 1 / (1 + np.exp(-3.0 * sure.astype(float)))}).to_numpy()


def fit_languages(labelled: DataFrame, text: str, lang: str, key: str, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` of the rows that have a text and a language, chosen by a hash of ``key``."""
    usable = labelled.where(F.col(lang).isNotNull() & F.regexp_like(text, F.lit(r"\p{L}")))
    langs = [r[0] for r in usable.select(F.col(lang).cast("string")).distinct().orderBy(lang).collect()]
    share = max(1, sample_rows // max(len(langs), 1))
    rows = (even_sample(usable, F.col(lang).cast("string"), key, share)
            .select(F.col(lang).cast("string").alias("label"), F.col(text).alias("text")))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = run_frequencies(batch["text"]).astype(np.float16)
            yield pd.DataFrame({"label": batch["label"], "runs": [r.tobytes() for r in runs]})

    sample = rows.mapInPandas(describe, "label string, runs binary").toPandas()
    x = np.array([np.frombuffer(r, np.float16) for r in sample["runs"]], np.float32).reshape(-1, FEATURES)
    label = sample["label"].to_numpy()
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    languages: dict[str, list[str]] = {}
    for code in langs:
        languages.setdefault(family_of.get(code, code), []).append(code)
    in_family = np.array([family_of.get(c, c) for c in label], object)
    pairs = {}
    for a, b in (pair for members in languages.values() for pair in combinations(members, 2)):
        both = (label == a) | (label == b)
        pairs[a, b] = linear_svm.fit(x[both], label[both] == a)
    return LanguageModel(languages, {f: linear_svm.fit(x, in_family == f) for f in languages}, pairs)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str, **keep: Column) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text."""
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("text"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch.drop(columns="text"), model.predict(batch["text"])], axis=1)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    return rows.mapInPandas(predict, f"{kept}lang_pred string, score double")
