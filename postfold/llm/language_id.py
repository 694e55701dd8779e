"""Identify a text's language by how well samples of each language help to compress it.

A zstandard dictionary of raw sample text is kept per language. A text is cut into blocks,
each block is compressed with every dictionary, and the language with the smallest total is
chosen. When the runner-up is almost as small, the choice is doubtful and can be rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from postfold.llm.columns import free_name

#: Training sample per language: so many whole texts.
SAMPLE_TEXTS = 64
#: Texts are compressed in blocks, so that a long text can't serve as its own dictionary.
BLOCK_BYTES = 4096
#: Compression levels: the higher one also finds matches of three bytes, which decide on a short text.
LEVEL, SHORT_LEVEL = 3, 16
#: A shorter text is compressed behind so many bytes of its supposed language, since nothing that small shrinks alone.
SHORT_BYTES = 1024
UNKNOWN = "und"
#: Texts whose margin is narrower than this are rejected.
LEAST_MARGIN = 0.003
NO_LETTERS = re.compile(r"[\W\d_]+")


def plain_words(text: str | None) -> bytes:
    """The text's words in lower case; digits and signs, which tell nothing of the language, are left out."""
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""  # such as raised digits alone


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text per language from ``labelled`` (doc_id, text, lang); rows without either are skipped.

    The sample is bounded: the SAMPLE_TEXTS rows of each language whose ids hash lowest, each
    with its whole text.
    """
    usable = labelled.where("lang is not null and text is not null")
    low = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(low)).where(F.col("n") <= SAMPLE_TEXTS).select("doc_id", "lang")
    texts = usable.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select("lang", "text")
    samples = defaultdict(list)
    for row in texts.collect():
        samples[row["lang"]].append(row["text"])
    return {lang: b" ".join(map(plain_words, sorted(found)[:SAMPLE_TEXTS])) for lang, found in sorted(samples.items())}


class Classifier:
    """The compressors of all languages, in one task."""

    def __init__(self, samples: dict[str, bytes]):
        self.long, self.short = {}, {}
        for lang, sample in samples.items():
            cut = min(SHORT_BYTES, len(sample) // 4)
            lead, compress = sample[:cut], self.compressor(sample[cut:], SHORT_LEVEL)
            self.short[lang] = lead, len(compress(lead)), compress
            self.long[lang] = self.compressor(sample, LEVEL)

    @staticmethod
    def compressor(sample: bytes, level: int) -> Callable[[bytes], bytes]:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=words, write_checksum=False, write_content_size=False).compress

    def sizes(self, data: bytes) -> Iterator[tuple[int, str]]:
        if len(data) < SHORT_BYTES:
            for lang, (lead, alone, compress) in self.short.items():
                yield max(1, len(compress(lead + data)) - alone), lang
        else:
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            for lang, compress in self.long.items():
                yield sum(len(compress(b)) for b in blocks), lang

    def __call__(self, text: str | None) -> tuple[str, float]:
        """Language and margin: the share by which the runner-up is larger, at most 1."""
        data = plain_words(text)
        sizes = sorted(self.sizes(data)) if data else []
        if not sizes:
            return UNKNOWN, 0.0
        return sizes[0][1], min(1.0, sizes[1][0] / sizes[0][0] - 1) if len(sizes) > 1 else 1.0


def identify(docs: DataFrame, samples: dict[str, bytes], lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its margin (0 to 1) added.

    The language is ``und`` and the margin 0 for a null text, one without a letter, or when
    nothing was learned. Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.drop(lang, score)
    shared = docs.sparkSession.sparkContext.broadcast(samples)  # bounded per language by the sample

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value)
        for batch in batches:
            found = [classifier(text) for text in batch["text"].to_pylist()]
            columns = [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, lang, score])

    return docs.mapInArrow(classify, StructType([*docs.schema, StructField(lang, StringType()), StructField(score, DoubleType())]))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold for held-out tests, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def keep_identified(docs: DataFrame, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The ``docs`` whose language is clear; their own labels are the training data."""
    found, margin = free_name(docs, "language_found"), free_name(docs, "language_margin")
    marked = identify(docs, learn_languages(docs), found, margin)
    return marked.where((F.col(found) != UNKNOWN) & (F.col(margin) >= least_margin)).select(*docs.columns)


def language_report(spark, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the fifth of them that is held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    samples = learn_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
