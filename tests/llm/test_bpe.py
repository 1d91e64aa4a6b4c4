import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matricula.llm import queries
from matricula.llm.bpe import DEFAULT_RANKS, SPLIT_PATTERN, ByteBpe, serialize_model
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df
from tests.support import to_multiset, make_df

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def get_ranks_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(name):
    lines = map(bytes.split, get_ranks_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **settings).encode_ordinary


def test_serialized_model_orders_pieces_by_rank():
    model = SentencePieceProcessor(
        model_proto=serialize_model([*BYTE_TOKENS, b"bc", b"ab"])
    )
    assert [model.get_score(rank) for rank in (1, 256, 257)] == [-1, -256, -257]
    assert model.encode("".join(model.id_to_piece(list(b"abc ab")))) == [
        97,
        256,
        32,
        257,
    ]
    with pytest.raises(ValueError, match="every byte"):
        serialize_model(BYTE_TOKENS[1:])


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x00\x1c\x85\xa0\u2003▁'sStdé漢🙂٣²1.-",
        "'ll",
        "the",
        "<unk>",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(0x800))), " " * 3000 + "a"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    tokenizer = ByteBpe.from_ranks(get_ranks_path(name))
    encode = load_tiktoken_encoder(name)
    encoded = (
        make_documents_df(spark, texts)
        .coalesce(1)
        .withColumn("ids", tokenizer.encode(F.col("text")))
    )
    for row in encoded.withColumn("data", tokenizer.decode(F.col("ids"))).collect():
        assert (row.ids, row.data) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


def test_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    tokenizer = ByteBpe(serialize_model(BYTE_TOKENS))
    invalid_df = make_df(spark, "data binary", [(b"a\xff\xc3",)])
    round_trip = tokenizer.decode(tokenizer.encode(F.col("data").cast("string")))
    assert invalid_df.select(round_trip).first()[0] == b"a\xff\xc3"
    assert invalid_df.limit(0).select(round_trip).collect() == []
    with pytest.raises(PythonException, match="out of bounds"):
        invalid_df.select(tokenizer.decode(F.array(F.lit(256)))).collect()


def test_sample_corpus_digests_match_tiktoken(spark, sample_season):
    encode = load_tiktoken_encoder(DEFAULT_RANKS)
    expected = []
    for row in queries.read_table(spark, sample_season, "documents").collect():
        ids = encode(row.text)
        serialized_ids = " ".join(map(str, ids))
        digests = [
            sha256(text.encode()).hexdigest() for text in (serialized_ids, row.text)
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(queries.token_round_trip(spark, sample_season)) == to_multiset(
        expected
    )
