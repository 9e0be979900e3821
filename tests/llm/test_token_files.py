"""Simple-8b words and token files: exact round trips, also against the tokenizer itself."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimflow.llm.token_files import BLOCK_IDS, PieceEncoder, pack, read_token_files, unpack, write_token_files


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("n", [0, 1, 59, BLOCK_IDS, BLOCK_IDS + 1, 3 * BLOCK_IDS - 7])
@pytest.mark.parametrize("highest", [0, 1, 50_256, 2**40, 2**64 - 1])
def test_words_hold_all_ids(n, highest):
    ids = np.random.default_rng(n).integers(0, highest, n, np.uint64, endpoint=True)
    ids[n // 3 : n // 2] = 0
    words, offsets = pack(ids)
    assert (unpack(words, offsets, n) == ids).all()
    assert len(offsets) == -(-n // BLOCK_IDS)
    if highest == 1 and n > 60:
        assert len(words) <= n / 60 + len(offsets)
    # Every block can be read alone.
    for block, (start, end) in enumerate(pairwise([*offsets, len(words)])):
        own = ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS]
        assert (unpack(words[start:end], np.zeros(1, np.uint32), len(own)) == own).all()


# Made-up texts full of the places where a text must not be taken apart.
HARD = ["", " ", "  a", "a ", "x² 5²5 it's. 'tis we'll\n\nhi  \n there b   c\x1cd \x1c e", "<|endoftext|> a\tb \t c",
        "naïve.\nNext\r\nline ½½ ½.5,5", "don't. 's's 5.5 a_b_c __ .a .b", "日本語。 テスト.\n\n\nx\n y\n", "é.a ́b"]


@pytest.mark.parametrize("most_pieces", [700_000, 3])
def test_pieces_give_the_tokens_of_the_whole_text(encode, most_pieces):
    rng = random.Random(2)
    texts = HARD + ["".join(rng.choices(["a", "B", " ", "  ", "\n", ".", ",", "'s", "é", "5", "½", "\t", "-"], k=40)) for _ in range(300)]
    encoder = PieceEncoder(encode, most_pieces)
    for _ in range(2):
        ids, sizes = encoder.encode(texts)
        ends = np.cumsum(sizes)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, sizes, strict=True)] == encode(texts)


def test_files_give_back_every_document_in_order(spark, documents, words, encode, tmp_path):
    rows = [(9, "two words"), (3, None), (3, ""), (5, " ".join(words(1, 60_000))), (None, "nobody"), (-4, "x"),
            (12, "same"), (11, "same"), *((i, f"text {i}") for i in range(20, 60))]
    write_token_files(documents(rows).repartition(5), str(tmp_path / "files"))
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(text or "")
    before, order = 0, []
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == before and ids[-1] == 0
        assert ids[:-1] in encode(texts[row["doc_id"]])
        before += len(ids)
        order.append(row["doc_id"])
    assert order == [None, -4, 3, 3, 5, 9, 11, 12, *range(20, 60)]


def test_no_documents_give_no_rows(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path / "files"))
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
