"""Tokenised documents in Parquet list columns that can be read in part.

Documents are dealt to files in ascending doc_id order. Each row holds the
document's token ids as a list column beside narrow metadata columns, so a
reader takes the metadata without touching the ids, and row groups, pages and
their indexes let it skip to a range of documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.tables import REMEMBERED_WORDS, kept_in_worker

_SPACE, _OTHER = r"[\t-\r\x{85}\p{Z}]", r"[^\t-\r\x{85}\p{Z}]"
#: White space of which more than the last character may go into one token.
_WIDE_SPACE = rf"{_SPACE}{{3}}|{_SPACE}{{2}}\z"
_LAST_SPACE, _FIRST_SPACE = f"({_SPACE})({_OTHER})", rf"([^\t-\r\x{{85}}\p{{Z}}\x00])({_SPACE})"
#: A mark behind a letter or digit, of the scripts where all Unicode versions agree about what is a letter.
_MARK_BEHIND_WORD = r"([0-9A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ])([!-/:-@\[-`{-~])"
_CUT = "\x00"
#: About how many bytes of text are encoded together, so that words which they share are looked up once.
_TEXT_AT_ONCE = 2 << 20
#: How byte-level vocabularies write the byte of a space.
_SPACE_BYTE = "\u0120"


def pieces_of(texts: pa.Array) -> pa.ListArray:
    """Texts cut behind each word, before the last white-space character in front of the next, and between words and marks.

    A byte-level tokenizer starts a token at each of these places, so pieces can be encoded apart. Texts must not hold `_CUT`.
    """
    cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{_CUT} "), "\n", f"{_CUT}\n{_CUT}")
    wide = pc.match_substring_regex(texts, _WIDE_SPACE)
    if pc.any(wide).as_py():
        spaced = pc.replace_substring_regex(texts.filter(wide), _LAST_SPACE, rf"{_CUT}\1\2")
        spaced = pc.replace_substring(spaced, f"{_CUT}\n", f"{_CUT}\n{_CUT}")
        cut = pc.replace_with_mask(cut, wide, pc.replace_substring_regex(spaced, _FIRST_SPACE, rf"\1{_CUT}\2"))
    return pc.split_pattern(pc.replace_substring_regex(cut, _MARK_BEHIND_WORD, rf"\1{_CUT}\2"), _CUT)


class Encoder:
    """Token ids of whole texts, equal to the tokenizer's own, with the ids of pieces remembered.

    Texts that hold a control token or `_CUT`, and all texts for tokenizers of other kinds, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self.control = [_CUT, *(token["content"] for token in parts.get("added_tokens", []))]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[n for token, n in vocabulary.items() if token.startswith(_SPACE_BYTE)]] = True
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.int32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of pieces whose only space is their first character: encoded as one text and cut at the spaces."""
        ids = np.frombuffer(self._encode(["".join(words)])[0], np.int32)
        starts, raw = (4 * np.flatnonzero(self.after_space[ids])).tolist(), ids.tobytes()
        if len(starts) != len(words):
            return self._encode(words)
        return [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        ids: dict[str, bytes] = {}
        words = [p for p in pieces if p[:1] == " " and p.rfind(" ") == 0 and not p[-1].isspace()]
        others = list(set(pieces).difference(words))
        for some, encode in ((words, self._encode_words), (others, self._encode)):
            for start in range(0, len(some), 200):
                part = some[start:start + 200]
                ids.update(zip(part, encode(part)))
        return [ids[piece] for piece in pieces]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """The ids of different pieces. Only new ones are encoded; of all pieces, those met last are remembered."""
        places = pc.index_in(pieces, value_set=self.known)
        is_new = places.is_null()
        new = self._encode_pieces(pieces.filter(is_new).to_numpy(zero_copy_only=False).tolist())
        ids = pc.replace_with_mask(self.known_ids.take(places), is_new, pa.array(new, pa.large_binary()))
        unmet = np.ones(len(self.known), bool)
        unmet[places.drop_null().to_numpy()] = False
        self.known = pa.concat_arrays([pieces, self.known.filter(pa.array(unmet))])[:REMEMBERED_WORDS]
        self.known_ids = pa.concat_arrays([ids, self.known_ids.filter(pa.array(unmet))])[:REMEMBERED_WORDS]
        return ids

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in the machine's byte order."""
        whole = [not self.by_piece or any(c in text for c in self.control) for text in texts]
        pieces = pieces_of(pa.array(["" if alone else text for text, alone in zip(texts, whole)], pa.large_string()))
        words = pieces.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        return [self._encode([text])[0] if alone else found for text, alone, found in zip(texts, whole, joined)]


def write_token_files(documents: DataFrame, tokenizer_json: str, path: str, end_id: int = 0, files: int | None = None,
                      encoding: str = "dictionary", row_group_mb: int = 64, page_kb: int = 256) -> None:
    """Encode every text and write it with `end_id` appended to Parquet files under `path`.

    `tokenizer_json` is the text of a tokenizer definition. Columns: `doc_id`, `file`
    (number of the file in doc_id order), `start_in_file`, `n_tokens`, `ids`.
    `encoding` stores ids against a dictionary (best for skewed ids) or as `delta`
    packed values. Null texts count as empty and give the end id alone; null doc_ids
    come first; rows that repeat a doc_id are all written, ordered by text. Extra
    columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, end = kept_in_worker(Encoder, tokenizer_json), 0, np.int32(end_id).tobytes()
        for batch in batches:
            rows = max(1, batch.num_rows * _TEXT_AT_ONCE // max(1, batch.nbytes))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                ids = [x + end for x in encoder.encode_all(part.column("text").to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("file"), pa.array(start + bounds[:-1]), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    names=["doc_id", "file", "start_in_file", "n_tokens", "ids"])
                start += int(bounds[-1])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(files, "doc_id") if files else texts.repartitionByRange("doc_id")
    encoded = (ordered.sortWithinPartitions("doc_id", "text").withColumn("file", F.spark_partition_id())
               .mapInArrow(encode, f"doc_id {id_type}, file int, start_in_file bigint, n_tokens bigint, ids array<int>"))
    writer = (encoded.write.option("parquet.block.size", row_group_mb << 20).option("parquet.page.size", page_kb << 10)
              .option("parquet.writer.version", "PARQUET_2_0").option("compression", "zstd"))
    if encoding == "delta":
        writer = writer.option("parquet.enable.dictionary#ids.list.element", "false")
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document with `start`, the ids of all documents before it, in doc_id order.

    The running total is taken over one small row per file, read from the narrow columns and
    sent to every task, so its size is bounded by the number of files. The ids stay where they are.
    """
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
              .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(before), "file")
            .withColumn("start", F.col("_before") + F.col("start_in_file")).drop("_before"))


def token_checksums(stored_tokens: DataFrame) -> DataFrame:
    """Per document `doc_id, start, n_tokens` and `ids_crc32`, the checksum of its ids as little-endian 32-bit integers."""
    id_type = stored_tokens.schema["doc_id"].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "start", "n_tokens")]
                                             + [pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored_tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
