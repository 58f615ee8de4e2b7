"""Language identification by compression.

One zstandard dictionary of raw sample text is kept for each language. A text
belongs to the language whose dictionary makes it smallest; if the runner-up
comes nearly as close, the text is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.workers import prepare_workers
from pitchside.sources.tables import read_table

UNKNOWN = "und"
DEFAULT_SAMPLE_ROWS = 400
DEFAULT_DICTIONARY_BYTES = 110_000
DEFAULT_MARGIN = 0.01
_PIECE = 1000
_CLEAR = 0.05
# Short matches count, since it is syllables and endings that tell languages apart.
_SETTINGS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_GREEDY, min_match=3, window_log=17, hash_log=16, chain_log=16, search_log=3,
    write_content_size=0, write_dict_id=0)
_NOT_LETTERS = regex.compile(r"\P{L}+")


def _letters(text: str | None) -> str:
    """Lower-case letters, with one space for everything between them."""
    return _NOT_LETTERS.sub(" ", text or "").strip().lower()


def _pieces(text: str) -> list[bytes]:
    return [text[k:k + _PIECE].encode("utf-8", "replace") for k in range(0, len(text), _PIECE)]


def fit_languages(labelled: DataFrame, sample_rows: int = DEFAULT_SAMPLE_ROWS,
                  dictionary_bytes: int = DEFAULT_DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for every language of ``labelled(text, lang)``.

    A dictionary holds pieces of about ``sample_rows`` different texts, chosen
    by a hash of the text, and at most ``dictionary_bytes``. Rows without a
    language or text are passed over.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    different = known.select("lang", F.xxhash64("text").alias("name")).distinct()  # copies are drawn together
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, sample_rows / n)))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = known.where(draw < share[F.col("lang")]).distinct().toPandas()
    pieces = {
        lang: sorted({p for t in texts for p in _pieces(_letters(t))}, key=lambda p: (zlib.crc32(p), p))
        for lang, texts in rows.groupby("lang")["text"]
    }
    # Labels can be wrong, and copies of a text can have several: each half is judged by the other half's
    # dictionaries, and what isn't clearly of its own language is left out.
    halves = [{lang: p[k::2] for lang, p in pieces.items()} for k in (0, 1)]
    judges = [_dictionaries(half, dictionary_bytes) for half in halves]
    agreed: dict[str, list[bytes]] = {lang: [] for lang in pieces}
    for half, judge in zip(halves, reversed(judges)):
        names = sorted(judge)
        packers = _packers(judge)
        for lang, some in half.items():
            found = [_smallest([p], packers, names) for p in some]
            agreed[lang] += [p for p, (best, score) in zip(some, found) if best == lang and score >= _CLEAR]
    return _dictionaries({lang: p or pieces[lang] for lang, p in agreed.items()}, dictionary_bytes)


def _dictionaries(pieces: dict[str, list[bytes]], size: int) -> dict[str, bytes]:
    return {lang: b" ".join(some)[:size] for lang, some in pieces.items() if some}


def _packers(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    packers = []
    for _, text in sorted(dictionaries.items()):
        raw = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=_SETTINGS)
        packers.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=_SETTINGS))
    return packers


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` from the whole ``text``.

    ``score`` is how much smaller the best language makes the text than the
    next one, as a share of the latter; texts below ``margin`` aren't accepted.
    A text that is null or has no letter is ``und`` with score 0 and isn't
    accepted. Columns of the same names are replaced. Ties go to the first
    language in code-point order.
    """
    prepare_workers(docs.sparkSession)
    names = sorted(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = _packers(dictionaries)
        for texts in columns:
            yield pd.DataFrame([_smallest(_pieces(_letters(t)), packers, names) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col("text")))
    return (
        found.withColumn("lang_pred", F.col("_found.lang_pred")).withColumn("score", F.col("_found.score"))
        .withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= margin)).drop("_found")
    )


def _smallest(pieces: list[bytes], packers: list[zstandard.ZstdCompressor], names: list[str]) -> tuple[str, float]:
    if not pieces or not names:
        return UNKNOWN, 0.0
    sizes = [sum(len(p.compress(x)) for x in pieces) for p in packers]
    best = min(range(len(names)), key=sizes.__getitem__)
    others = [s for k, s in enumerate(sizes) if k != best]
    return names[best], 1 - sizes[best] / min(others) if others else 1.0


def held_out(docs: DataFrame) -> DataFrame:
    """Mark the quarter of the documents, by id, that no model is fitted on."""
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document, learned from those not held out."""
    docs = held_out(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    found = identify_languages(docs.drop("lang"), fit_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
