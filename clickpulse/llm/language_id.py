"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds those of
its letters, each permuted by its place, by multiplication.  The vectors of a
text's n-grams, added up, are its profile; the profiles of a language's texts,
added up, are that language's prototype.  A text gets the language whose
prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.tables import bounded_sample_of_each

UNDETERMINED = "und"
SIZE = 512
#: 0 stands for whatever lies between words, 1-26 for a-z; all other letters share the rest.
SYMBOLS = 64


class Profiles:
    """Profiles of texts; letters and their vectors are the same in every process."""

    def __init__(self, size: int = SIZE) -> None:
        letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (SYMBOLS, size))
        self.first, self.second, self.third = np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters
        self.size = size
        points = np.arange(0x110000, dtype=np.uint32)
        alphabetic = np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)
        self.symbol = np.where(alphabetic, 27 + points % (SYMBOLS - 27), 0).astype(np.int32)
        self.symbol[ord("a"):ord("z") + 1] = np.arange(1, 27)

    def of(self, text: str | None) -> np.ndarray | None:
        """The unit-length profile of a text; None for one without letters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = np.concatenate(([0], self.symbol[points], [0]))
        symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
        if len(symbols) < 3:
            return None
        grams, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
        bound = self.first[grams // SYMBOLS ** 2] * self.second[grams // SYMBOLS % SYMBOLS] * self.third[grams % SYMBOLS]
        bundle = np.einsum("i,ij->j", counts.astype(np.float32), bound.astype(np.float32))
        return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


_profiles: Profiles | None = None


def _shared_profiles() -> Profiles:
    global _profiles
    _profiles = _profiles or Profiles()
    return _profiles


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    max_rows: int = 20_000) -> dict[str, list[float]]:
    """Prototypes by language, each from about ``max_rows`` rows of ``labelled`` chosen by the hash of ``key``.

    Languages with fewer rows are learned from all of them, however many others
    have.  Rows without a language, or whose text has no letters, teach nothing.
    """
    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, words in zip(batch["lang"], batch["text"], strict=True):
                if (profile := _shared_profiles().of(words)) is not None:
                    sums[name] = sums.get(name, 0) + profile
        for name, total in sums.items():
            yield pd.DataFrame({"lang": [name], "profile": [total.astype(float)]})

    rows = bounded_sample_of_each(labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()), lang, key, max_rows)
    sums = (rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInPandas(bundled, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("profile")))
    return {row["lang"]: [place["value"] for place in row["profile"]] for row in sums.collect()}


def has_letters(text: Column) -> Column:
    """False for texts that are null or have no letters, which no prototypes could give a language."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, words or "")) for words in texts], dtype=bool)

    return found(text)


def identify_language(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with that language's prototype (0 to 1).

    Texts that are null or have no letters, and all texts if nothing was
    learned, are ``und`` with score 0.  Of equal scores the first name wins.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] for name in names] or np.zeros((0, SIZE)), dtype=np.float32)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def judged(words: str | None) -> tuple[str, float]:
        profile = _shared_profiles().of(words) if names else None
        if profile is None:
            return UNDETERMINED, 0.0
        scores = matrix @ profile
        best = int(np.argmax(scores))
        return names[best], float(np.clip(scores[best], 0, 1))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judged(words) for words in texts], columns=["lang", "score"])

    return identify(text)
