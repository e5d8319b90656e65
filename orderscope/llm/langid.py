"""Language identification with segmentation-marginalised unigram models.

Every language has its own probabilities over the pieces of one fixed public
vocabulary. A word can be cut into pieces in many ways; its probability is the
sum over all of them, computed by the forward algorithm. The language whose
words are likeliest wins.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.flat import flat_bytes, row_blocks, row_words, word_hashes

UNDETERMINED = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Codes of the bytes that letters consist of: a-z, then everything beyond ASCII. Other bytes have none.
LETTER_CODE = np.array([b - 97 if 97 <= b <= 122 else b - 102 if b >= 128 else 255 for b in range(256)], np.uint8)
CODES = 154
# Words are scored in blocks of so many words and bytes at most, or one longer word, and
# sums are rescaled every so many bytes, since those of a long word are too small for a double.
BLOCK_WORDS, BLOCK_BYTES, RESCALE = 1 << 14, 1 << 18, 8


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the Latin-1 capitals of UTF-8 text."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    out[accented] += 32
    return out


def read_pieces(path: str) -> list[bytes]:
    """Letter pieces of a rank file (base64 piece and rank per line), case-folded, plus all single bytes of letters."""
    pieces = {bytes([b]) for b in range(256) if LETTER_CODE[b] < CODES}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).strip()
            if piece and all(b >= 128 or chr(b).isalpha() for b in piece):
                pieces.add(fold_case(np.frombuffer(piece, np.uint8)).tobytes())
    return sorted(pieces)


@dataclass
class Words:
    """Distinct words of some texts by falling length: places in ``codes``, the texts' bytes as letter codes."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """(words, their codes as a padded matrix, their lengths), each matrix as wide as its longest word."""
        k = 0
        while k < len(self.lengths):
            width = int(self.lengths[k])
            part = slice(k, k + max(1, min(BLOCK_WORDS, BLOCK_BYTES // width)))
            places = np.minimum(self.starts[part, None] + np.arange(width), len(self.codes) - 1)
            yield part, self.codes[places], self.lengths[part]
            k = part.stop


class PieceModel:
    """A trie of the vocabulary with one row of piece probabilities per trie node.

    ``step[node, code]`` is the next node; node 0 is a dead end and node 1 the
    root. ``weight[node, language]`` is 0 where the path is not a piece.
    """

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages, self.longest = languages, max(map(len, pieces))
        nodes: dict[bytes, int] = {b"": 1}
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes) + 1)
        self.step = np.zeros((len(nodes) + 1, CODES), np.int32)
        for path, node in nodes.items():
            if path:
                self.step[nodes[path[:-1]], LETTER_CODE[path[-1]]] = node
        self.is_piece = np.zeros(len(nodes) + 1, bool)
        self.is_piece[[nodes[p] for p in pieces]] = True
        self.weight = np.repeat(self.is_piece[:, None] / len(pieces), len(languages), axis=1)

    def paths(self, chars: np.ndarray, lengths: np.ndarray, i: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The pieces that may start at byte i of the words: (end, rows of words, trie nodes).

        Words are sorted by falling length, so those that reach an end come first.
        """
        rows, nodes = np.arange(len(lengths)), np.ones(len(lengths), np.int32)
        for end in range(i + 1, chars.shape[1] + 1):
            rows = rows[:np.searchsorted(rows, np.searchsorted(-lengths, -end, "right"))]
            nodes = self.step[nodes[:len(rows)], chars[rows, end - 1]]
            live = np.flatnonzero(nodes)
            rows, nodes = rows[live], nodes[live]
            if not len(rows):
                return
            piece = self.is_piece[nodes]
            yield end, rows[piece], nodes[piece]

    def score(self, words: Words) -> np.ndarray:
        """Log probability of each word in each language, summed over all segmentations.

        Only the sums that a piece can still reach are kept, so a word can have any length.
        """
        out = np.zeros((len(words.lengths), len(self.languages)))
        for part, chars, lengths in words.blocks():
            # sums[end % keep, word, language]: probability of the word's first ``end`` bytes, divided by exp(scale).
            keep = min(self.longest, chars.shape[1]) + 1
            sums, scale = np.zeros((keep, len(lengths), len(self.languages))), np.zeros((len(lengths), len(self.languages)))
            sums[0] = 1
            for i in range(chars.shape[1] + 1):
                longer, reach = (int(np.searchsorted(-lengths, -n, "right")) for n in (i + 1, i))
                now = sums[i % keep]
                out[part][longer:reach] = np.log(now[longer:reach]) + scale[longer:reach]
                for end, rows, nodes in self.paths(chars, lengths, i):
                    sums[end % keep, rows] += now[rows] * self.weight[nodes]
                now[:] = 0
                if i % RESCALE == RESCALE - 1 and longer:
                    largest = sums[:, :longer].max(axis=0)
                    sums[:, :longer] /= largest
                    scale[:longer] += np.log(largest)
        return out

    def fit(self, words: Words, counts: np.ndarray, rounds: int) -> None:
        """Expectation maximisation over words with their counts in each language."""
        for _ in range(rounds):
            used, logs = np.zeros_like(self.weight), self.score(words)
            for part, chars, lengths in words.blocks():
                self._expect(chars, lengths, counts[part], logs[part], used)
            used = (used + 0.01) * self.is_piece[:, None]
            self.weight = used / used.sum(axis=0)

    def _expect(self, chars: np.ndarray, lengths: np.ndarray, counts: np.ndarray, logs: np.ndarray, used: np.ndarray) -> None:
        """Add the expected number of uses of every piece in these words.

        Each byte of a word weighs as much as makes the whole word's probability 1, which keeps the sums in range.
        """
        even = np.exp(-logs / lengths[:, None])
        before, after = (np.zeros((chars.shape[1] + 1, *logs.shape)) for _ in range(2))
        before[0] = after[lengths, np.arange(len(lengths))] = 1
        for i in range(chars.shape[1]):
            for end, rows, nodes in self.paths(chars, lengths, i):
                before[end, rows] += before[i, rows] * self.weight[nodes] * even[rows] ** (end - i)
        for i in reversed(range(chars.shape[1])):
            for end, rows, nodes in self.paths(chars, lengths, i):
                onward = after[end, rows] * self.weight[nodes] * even[rows] ** (end - i)
                after[i, rows] += onward
                np.add.at(used, nodes, before[i, rows] * onward * counts[rows])


def word_table(texts: pa.Array, most: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    """Distinct letter runs of blocks of texts, of any length.

    Yields (first row, row after the last, row of each word, index of each word
    among the distinct ones, the distinct ones).
    """
    data, offsets = flat_bytes(texts)
    for i, j in row_blocks(offsets, most):
        part = fold_case(data[offsets[i]:offsets[j]])
        codes = LETTER_CODE[part]
        starts, ends, row = row_words(codes < CODES, offsets[i:j] - offsets[i])
        _, first, index = np.unique(word_hashes(part, starts, ends), return_index=True, return_inverse=True)
        lengths = (ends - starts)[first]
        order = np.argsort(-lengths, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield i, j, row, place[index], Words(codes, starts[first[order]], lengths[order])


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict(batches: Iterator[pa.RecordBatch], model: PieceModel, keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Add ``lang_pred`` and ``score`` to batches whose first column is ``text``."""
    first = 0 if keep_text else 1
    for batch in batches:
        texts = batch.column(0)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for i, j, row, index, distinct in word_table(texts):
            if not len(row):
                continue
            logs = model.score(distinct)
            sums = np.stack([np.bincount(row, logs[index, k], j - i) for k in range(logs.shape[1])], axis=1)
            words = np.bincount(row, minlength=j - i)
            # The square root keeps the posterior of long texts from being always 1:
            # neighbouring words are not independent evidence.
            sums /= np.sqrt(np.maximum(words, 1))[:, None]
            share = np.exp(sums - sums.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best[i:j] = np.where(words > 0, share.argmax(axis=1), -1)
            score[i:j] = np.where(words > 0, share.max(axis=1), 0)
        # Bytes of other scripts and of symbols look alike; texts without a-z are looked at again.
        latin = pc.match_substring_regex(texts, "[A-Za-z]").fill_null(False).to_numpy(zero_copy_only=False)
        for r in np.flatnonzero((best >= 0) & ~latin):
            if not has_letter(texts[int(r)].as_py()):
                best[r], score[r] = -1, 0
        names = np.array([*model.languages, UNDETERMINED], object)
        yield pa.record_batch([*batch.columns[first:], pa.array(names[best], pa.string()), pa.array(score)],
                              names=[*batch.schema.names[first:], "lang_pred", "score"])


def fit_languages(labelled: DataFrame, vocabulary: str, sample_bytes: int = 2 << 20, rounds: int = 3) -> PieceModel | None:
    """Fit piece probabilities on ``(text, lang)`` rows; None if no row has a language.

    Only the fit uses a sample: distinct texts chosen by a hash, of about
    ``sample_bytes`` bytes at most, shared evenly by the languages.
    """
    rows = labelled.where("lang is not null and text is not null")
    totals = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()}
    if not totals:
        return None
    languages = sorted(totals)
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1.0, sample_bytes / len(languages) / max(1, totals[k])))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang").distinct()
    texts = picked.toArrow()
    model = PieceModel(read_pieces(vocabulary), languages)
    if not texts.num_rows:
        return model
    of = np.array([languages.index(x) for x in texts.column("lang").to_pylist()])
    column = pa.concat_arrays(texts.column("text").chunks)
    _, _, row, index, distinct = next(word_table(column, most=1 << 62))
    counts = np.stack([np.bincount(index[of[row] == k], minlength=len(distinct.lengths)) for k in range(len(languages))], axis=1)
    model.fit(distinct, counts, rounds)
    return model


def identify_language(docs: DataFrame, learn_from: Column, vocabulary: str | None = None, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of ``text``, or beside it with ``keep_text``.

    Learns from rows where ``learn_from`` holds and ``lang`` is not null, and
    predicts from the text alone. A null text, or one without letters, gets
    ``und`` with score 0, as does every text when no row is labelled.
    ``vocabulary`` is a rank file; by default the multilingual one in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = fit_languages(docs.where(learn_from).select(F.col("text").cast("string"), F.col("lang").cast("string")), path)
    text, others = F.col("text").cast("string").alias("text"), docs.drop("text", "lang_pred", "score").columns
    rest = docs.select(*([text] if keep_text else []), *others)
    if model is None:
        return rest.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(text, *others).mapInArrow(lambda b: predict(b, model.value, keep_text), schema)


def held_out() -> Column:
    """The quarter of the documents that the model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``folder``, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs.withColumn("held_out", held_out()), ~held_out())
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang")
