"""Language identification: multinomial naive Bayes over hashed character n-grams.

Characters other than letters count as one kind of gap, so the model sees
letters and word edges only. Each n-gram of one to three characters is
hashed into a row of a matrix of log probabilities, one column per
language. The matrix has a fixed size per language and is broadcast; a
batch of texts is scored by looking up the rows of all its n-grams and
summing them by text.

A text that is null or has no letter gets the language ``und`` and the
score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark.llm import arrays
from cogspark.llm.sampling import LONGEST_TRAINING_TEXT, bounded_sample
from cogspark.llm.stored import free_name

BUCKETS = 1 << 16
UNDETERMINED = "und"


def gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n-gram length, the bucket of the n-gram at every character; text offsets; letters per text."""
    points, offsets = arrays.code_points([t.lower() for t in texts])
    letters = arrays.letter_table()[points]
    signs = np.where(letters, points, 32).astype(np.uint64)
    grams, seen = [], np.zeros(len(signs), dtype=np.uint64)
    for order in range(3):
        seen = arrays.mix(seen + np.concatenate([np.full(order, 32, dtype=np.uint64), signs[:len(signs) - order]])
                          + np.uint64(order + 1))
        grams.append((seen & np.uint64(BUCKETS - 1)).astype(np.int64))
    return grams, offsets, arrays.sum_by_text(letters.astype(np.int64), offsets)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            texts = rows["text"].tolist()
            total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            for part in arrays.chunks(texts):
                for grams in gram_buckets(texts[part])[0]:
                    total += np.bincount(grams, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})


class LanguageModel:
    """Log probabilities of hashed n-grams, a column per language."""

    def __init__(self, languages: list[str], log_probabilities: np.ndarray):
        self.languages, self.log_probabilities = languages, log_probabilities

    @classmethod
    def fit(cls, labelled: DataFrame, most: int = 8_000) -> LanguageModel:
        """Learn from ``text`` and ``lang`` of about ``most`` rows of ``labelled`` (doc_id, text, lang)."""
        usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") <= LONGEST_TRAINING_TEXT))
        counts = (bounded_sample(usable, "doc_id", most).select("text", "lang")
                  .mapInPandas(_count_grams, "lang string, bucket int, n long")
                  .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
        languages = sorted(counts["lang"].unique())
        table = np.full((BUCKETS, len(languages)), 0.5)
        columns = {lang: i for i, lang in enumerate(languages)}
        np.add.at(table, (counts["bucket"].to_numpy(), counts["lang"].map(columns).to_numpy(dtype=int)), counts["n"])
        return cls(languages, np.log(table / table.sum(axis=0)).astype(np.float32))

    def predict_texts(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score`` (the posterior probability of that language) of each text."""
        found = []
        for part in arrays.chunks(texts):
            grams, offsets, letters = gram_buckets([t or "" for t in texts[part]])
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            for i in range(len(self.languages)):
                column = np.ascontiguousarray(self.log_probabilities[:, i])
                total[:, i] = arrays.sum_by_text(sum(column[g] for g in grams).astype(np.float64), offsets)
            if not self.languages:
                found.append(pd.DataFrame({"lang_pred": [UNDETERMINED] * len(total), "score": 0.0}))
                continue
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            found.append(pd.DataFrame({
                "lang_pred": np.where(letters > 0, np.array(self.languages, dtype=object)[best], UNDETERMINED),
                "score": np.where(letters > 0, score, 0.0)}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": []})

    def predict(self, docs: DataFrame, text: str = "text") -> Column:
        """Struct column (lang_pred, score) for the texts of ``docs``."""
        model = docs.sparkSession.sparkContext.broadcast((self.languages, self.log_probabilities))

        @F.pandas_udf("lang_pred string, score double")
        def predict(batch: pd.Series) -> pd.DataFrame:
            return LanguageModel(*model.value).predict_texts(batch.tolist())

        return predict(F.col(text))


def detected(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised, by a model learnt from their own ``lang`` values.

    Documents without letters and those scored under ``least_score`` go; columns stay as they are. If no document names
    a language, nothing can be judged and only documents without letters go.
    """
    model = LanguageModel.fit(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "found")
    found = docs.withColumn(name, model.predict(docs))
    return found.where((F.col(name)["lang_pred"] != UNDETERMINED) & (F.col(name)["score"] >= least_score)).drop(name)
