"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read as the protobuf it is, and its parts are rebuilt for the
other library: the normaliser, the marker that stands for spaces, the pieces with their scores
(unigram models) or the merges that follow from them (BPE models), and the
fallback to bytes. Parity with the original library can be verified per text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from building_analytics.llm.arrow_tasks import slices

MARK = "▁"
#: Kinds of pieces in the protobuf.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Words encoded as one text; they are told apart again by their markers.
WORDS_PER_TEXT = 64
#: Texts handed to a library at once; their results are Python lists, many times the size of the ids.
TEXTS_PER_CALL = 256
COLUMNS = "token_ids array<int>, same_ids boolean, restored boolean"


def _spelled(piece: sentencepiece_model_pb2.ModelProto.SentencePiece, unknown: str) -> bytes:
    """What a piece stands for in a text."""
    if piece.type == BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return {CONTROL: "", UNKNOWN: unknown}.get(piece.type, piece.piece.replace(MARK, " ")).encode()


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best piece first."""
    ways = []
    for piece, score in pieces.items():
        cuts = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
        ways += [(-score, i, cut) for i, cut in enumerate(cuts) if cut[0] in pieces and cut[1] in pieces]
    return [cut for _, _, cut in sorted(ways)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer with the pieces, ids and rules of a serialised SentencePiece model (unigram or BPE)."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trained, rules = proto.trainer_spec, proto.normalizer_spec
    bytes_known = any(p.type == BYTE for p in proto.pieces)
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    if trained.model_type == trained.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], unk_id=unknown, byte_fallback=bytes_known)
    elif trained.model_type == trained.BPE:
        joinable = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        ids = {p.piece: i for i, p in enumerate(proto.pieces)}
        core = models.BPE(ids, _merges(joinable), unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=bytes_known)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces):
        # No piece spans the start of a word, so words can be encoded (and remembered) one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    start = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *start])
    return tokenizer


class Codec:
    """Encodes and decodes Arrow arrays of texts with a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.tokenizer = build_tokenizer(model)
        self.prefixed = rules.add_dummy_prefix
        #: Words can be encoded apart if nothing but the marker changes a text and no piece spans a word's start.
        self.apart = self.prefixed and not rules.precompiled_charsmap and bool(self.tokenizer.pre_tokenizer)
        self.words = Tokenizer(self.tokenizer.model)
        self.begins = np.array([p.piece.startswith(MARK) for p in proto.pieces])
        self.spelled = pa.array([_spelled(p, proto.trainer_spec.unk_surface) for p in proto.pieces], pa.binary())
        #: Control pieces have no text. A text's first other piece loses the marker that encoding put in front.
        self.silent = np.array([p.type == CONTROL for p in proto.pieces])
        self.marked = np.array([p.type in (NORMAL, USER_DEFINED) and p.piece.startswith(MARK) for p in proto.pieces])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        marked = pc.binary_join_element_wise(MARK, words, "").to_pylist()
        lines = ["".join(marked[i : i + WORDS_PER_TEXT]) for i in range(0, len(marked), WORDS_PER_TEXT)]
        ids = [np.empty(0, np.int32)]
        for at in range(0, len(lines), TEXTS_PER_CALL):
            encoded = self.words.encode_batch_fast(lines[at : at + TEXTS_PER_CALL], add_special_tokens=False)
            ids += [np.array(e.ids, np.int32) for e in encoded]
        ids = np.concatenate(ids)
        return ids, np.diff(np.append(np.flatnonzero(self.begins[ids]), len(ids)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text; NULL counts as empty. Where spaces are single, each distinct word is encoded once."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring_regex(texts, f"^ |  | $|{MARK}"), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        whole |= not self.apart
        split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        coded = split.flatten().dictionary_encode()
        flat, sizes = self._encode_words(coded.dictionary)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        lengths, word_ends = sizes[codes], split.offsets.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        stream = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        fast = iter(np.split(stream, ends[word_ends[1:-1]]) if len(split) else [])
        slow = iter(self.tokenizer.encode_batch_fast(texts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False))
        ids = [np.array(next(slow).ids, np.int32) if w else next(fast) for w in whole]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids; bytes that are not valid UTF-8 become replacement characters."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy(zero_copy_only=False))
        heard = np.flatnonzero(~self.silent[flat]) if len(flat) else np.empty(0, np.int64)
        beginning, first = np.unique(owner[heard], return_index=True)
        stripped = np.zeros(len(ids), bool)
        stripped[beginning] = self.marked[flat[heard[first]]] & self.prefixed
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))])
        spelled = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.spelled.take(pa.array(flat)))
        texts = [t.as_py()[int(s) :].decode(errors="replace") for t, s in zip(pc.binary_join(spelled, b""), stripped)]
        # Bytes on both sides of a control piece don't make a character together.
        for i in np.unique(owner[np.flatnonzero(self.silent[flat])] if len(flat) else []):
            breaks = np.flatnonzero(self.silent[flat[offsets[i] : offsets[i + 1]]])
            parts = np.split(np.arange(offsets[i], offsets[i + 1]), breaks)
            text = "".join(b"".join(spelled.values.take(pa.array(part)).to_pylist()).decode(errors="replace") for part in parts)
            texts[i] = text[int(stripped[i]) :]
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``token_ids``, ``same_ids`` and ``restored`` for every row of ``docs``.

    ``same_ids`` tells whether the SentencePiece library gives the same ids, ``restored``
    whether they decode to the text again. A NULL text counts as empty and has no ids. Repeated rows are kept. Each task encodes its batches with as many
    threads as it has cores. Other columns are not read.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, {COLUMNS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threads = TaskContext.get().cpus()
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        codec = Codec(shared.value)
        original = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                ids = codec.encode(texts)
                same = []
                for at in range(0, len(texts), TEXTS_PER_CALL):
                    few = pc.fill_null(texts[at : at + TEXTS_PER_CALL], "").to_pylist()
                    wanted = original.encode(few, num_threads=threads)
                    same += [np.array_equal(a.values, b) for a, b in zip(ids[at : at + TEXTS_PER_CALL], wanted)]
                restored = pc.equal(codec.decode(ids), pc.fill_null(texts, ""))
                columns = [part.column("id"), ids, pa.array(same, pa.bool_()), restored]
                yield pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "same_ids", "restored"])

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Id and ``text`` of every row of ``encoded``; NULL ids give a NULL text."""
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            given = batch.column("ids")
            texts = codec.decode(pa.array(given.to_pylist(), pa.list_(pa.int32())).fill_null([]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pc.if_else(given.is_valid(), texts, None)], ["id", "text"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
