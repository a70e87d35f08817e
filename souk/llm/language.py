"""The languages of a text, as a mixture estimated by expectation maximisation.

Each language is a distribution over hashed byte triples, counted in documents
whose language is known. A text is read as a mixture: expectation maximisation
finds the share of each language that makes its triples likeliest. Languages
stay in the set only while they raise the likelihood by more than a penalty, so
a few foreign words don't add a language and a quoted passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # what is no letter separates words


def triples(text: str) -> np.ndarray:
    """The bucket of every run of three bytes; blanks, digits and marks all read as one sign."""
    raw = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))]
    if len(raw) < 3:
        return np.empty(0, np.int64)
    code = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageModel:
    """Per language (a row each), the likelihood of every bucket: 256 KB a language."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str, penalty: float, rounds: int = 30) -> list[tuple[str, float]]:
        """Languages and their shares, the largest first."""
        buckets, counts = np.unique(triples(text), return_counts=True)
        if not len(buckets) or not self.languages:
            return []
        per = self.likelihood[:, buckets]
        total = counts.sum()
        # Neighbouring triples overlap, so they tell about a third of what as many separate ones would.
        weights = counts / 3

        def fit(chosen: list[int]) -> tuple[np.ndarray, float]:
            part, share = per[chosen], np.full(len(chosen), 1 / len(chosen))
            for _ in range(rounds if len(chosen) > 1 else 0):
                joint = share[:, None] * part
                new = (joint / joint.sum(0)) @ counts / total
                done = np.abs(new - share).max() < 1e-3
                share = new
                if done:
                    break
            return share, float(np.log(share @ part) @ weights)

        best = int(np.argmax(np.log(per) @ counts))
        chosen, (share, score) = [best], fit([best])
        everything, _ = fit(list(range(len(self.languages))))
        for other in np.argsort(-everything).tolist():
            if other == best or everything[other] < 0.02:
                continue
            wider, better = fit([*chosen, other])
            if better - score > penalty * np.log(total + 1):
                chosen, share, score = [*chosen, other], wider, better
        order = np.argsort(-share, kind="stable")
        return [(self.languages[chosen[i]], float(share[i])) for i in order]


def fit_languages(known: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_docs: int = 10_000) -> LanguageModel:
    """Count triples in ``known``, or in about ``max_docs`` documents of each language with more.

    The sample is drawn by a hash of the text. Rows without text or language are
    ignored. Counts are smoothed by half a count.
    """
    rows = known.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, int(min(1.0, max_docs / sizes[lang]) * 1_000_000))])
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                seen[lang] += np.bincount(triples(text), minlength=BUCKETS)
        for lang, counts in seen.items():
            there = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": there, "n": counts[there]})

    counts = np.full((len(languages), BUCKETS), 0.5)
    summed = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    found = summed.toPandas()  # at most BUCKETS rows a language
    counts[np.searchsorted(languages, found["lang"].tolist()), found["bucket"]] += found["sum(n)"]
    return LanguageModel(languages, counts / counts.sum(1, keepdims=True))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      penalty: float = 3.0) -> DataFrame:
    """``docs`` with ``lang_pred`` (the language with the largest share),
    ``score`` (that share) and ``lang_shares`` (all languages of the text).

    A null text, or one without a letter, is ``und`` with score 0. Columns of
    ``docs`` named like the new ones are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, lang_shares array<struct<lang string, share double>>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shares = sent.value.mixture(text, penalty) if has_letter(text) else []
            lang, score = shares[0] if shares else ("und", 0.0)
            rows.append((lang, min(1.0, score), [{"lang": a, "share": b} for a, b in shares]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "lang_shares"])

    new = ("lang_pred", "score", "lang_shares")
    return docs.withColumn("_found", predict(text_col)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in new], "_found.*")
