"""Parity with the SentencePiece library and exact round trips."""

import random

import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from building_analytics.llm import sentencepiece_codec

from .rows import documents, odd_texts

SPACES = ["a  b", " a", "a ", "   ", "x\n\n y", "<s> </s> <unk>", "--------", "12 345", "<0x41>"]


def test_ids_and_texts(spark, tokenizer_dir):
    model_file = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = [*odd_texts(), *SPACES]
    original = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = sentencepiece_codec.encode(documents(spark, texts, extra=("id", "token_ids")), model_file)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["token_ids"] == original.encode(text or "") and rows[i]["same_ids"] and rows[i]["restored"], text
    decoded = sentencepiece_codec.decode(encoded, model_file).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {i: t or "" for i, t in enumerate(texts)}
    assert sentencepiece_codec.encode(documents(spark, []), model_file).count() == 0


def test_decoding_equals_the_library_for_every_id(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    original, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.Codec(model)
    rng = random.Random(8)
    size = original.get_piece_size()
    ids = [[], *([i] for i in range(size)), *([1, i] for i in range(0, size, 9)), [1, 306], [0, 306], [306, 0, 2, 306], [2, 1]]
    ids += [[rng.choice([0, 1, 2, 200, rng.randrange(size)]) for _ in range(rng.randint(2, 9))] for _ in range(3000)]
    decoded = codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    wrong = [(i, a, b) for i, a, b in zip(ids, decoded, original.decode(ids)) if a != b]
    assert not wrong, wrong[:5]


def test_unigram_model():
    """A small unigram model, written by hand, with byte fallback and white space clean-up."""
    proto = sentencepiece_model_pb2.ModelProto()
    pieces = [("<unk>", 0, 2), *((f"<0x{b:02X}>", -9.0, 6) for b in range(256))]
    pieces += [(p, s, 1) for p, s in [("▁", -3.0), ("a", -4.0), ("b", -4.1), ("ab", -5.0), ("▁a", -4.5), ("ba", -5.5), ("▁ab", -7.0)]]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    model = proto.SerializeToString()
    original, tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.build_tokenizer(model)
    for text in ["ab", "abab ba", "  a   b ", "aéb", "bbb a"]:
        assert tokenizer.encode(text, add_special_tokens=False).ids == original.encode(text), text
