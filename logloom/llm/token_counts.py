"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section by itself would count other tokens than training sees,
because tokens may cross section boundaries.  Here the whole text is encoded
once, and each token's span is looked up among the spans of the sections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.textbatch import TextSlice, batches, slices
from logloom.llm.tokens import encoder_for, tokenizer_file

COUNTS_SCHEMA = "doc_id long, section long, start long, n_chars long, n_tokens long"


def line_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every line of a slice, and its row.  A line includes its line break; an empty text is one empty line."""
    breaks = np.flatnonzero(part.data == 0x0A) + 1
    inner = breaks[~np.isin(breaks, part.bounds)]
    starts = np.concatenate([part.bounds[:-1], inner])
    rows = np.concatenate([np.arange(len(part)), np.searchsorted(part.bounds, inner, "right") - 1])
    order = np.lexsort((starts, rows))
    return starts[order], rows[order]


def count_section_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokens of each line of each document: doc_id, section (line number), start and n_chars (code points), n_tokens.

    A token that crosses a boundary counts for the section that holds its
    middle byte, the earlier one of two; with two sections that is the one with
    the larger share of the token.  A document's counts add up to the length of
    its whole encoding.  A null or empty text has one section without tokens.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def counts(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches(found):
            for part in slices(batch.column(1)):
                ids, _ = encoder.encode(part)
                ends = np.cumsum(encoder.widths[ids])
                middles = (2 * ends - encoder.widths[ids] - 1) // 2
                starts, rows = line_spans(part)
                filled = np.flatnonzero(np.diff(np.append(starts, len(part.data))))
                owners = filled[np.searchsorted(starts[filled], middles, "right") - 1] if len(filled) else np.zeros(0, np.int64)
                tokens = np.bincount(owners, minlength=len(starts))
                chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                first = np.searchsorted(rows, np.arange(len(part)))
                columns = (np.arange(len(rows)) - first[rows], chars[starts] - chars[part.bounds[rows]], np.diff(chars[np.append(starts, len(part.data))]), tokens)
                doc_ids = batch.column(0).slice(part.first, len(part)).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(c.astype(np.int64)) for c in columns)], names=["doc_id", "section", "start", "n_chars", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(counts, COUNTS_SCHEMA)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return count_section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
