"""Token ids, shards and packing against whole-text encoding and plain best-fit."""

import bisect
import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lattix.llm import tokens
from lattix.llm.packing import best_fit, pack
from lattix.llm.shards import WaveletMatrix, open_shard, read_shards, write_shards
from lattix.llm.tokens import encoder, read_tokenizer

WORDS, BYTES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
ODD = [
    None, "", " ", "\n", "a  b", "a   b \n\n c\t", "x ", "a \nb", "a\n b", "x\n\n\n  \n y  ", "\xa0x\x1c!\x1c é e\u0301  's 12 34\r\n",
    "<|endoftext|> <|startoftext|>x", "Σ ΑΣ İ ß  y\u0085z", "a\x00 b | c|d _x", "word " * 5000,
]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_joined_ids_are_those_of_whole_texts(path, documents):
    coder, whole = encoder(read_tokenizer(path)), Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = ODD + [t for _, t in documents[1][:60]]
    ids, first = coder.encode(pa.array(texts), 2)
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == whole.encode(text or "", add_special_tokens=False).ids + [2]
    assert len(coder.encode(pa.array([], pa.string()), 2)[0]) == 0


def test_wavelet_matrix_answers_like_the_sequence():
    random.seed(1)
    ids = np.array([random.choice([1, 2, 3, 500, 49000]) for _ in range(5000)])
    matrix = WaveletMatrix.build(ids, 16)
    assert (matrix.tokens() == ids).all()
    for at in range(0, 5000, 397):
        assert matrix.access(at) == ids[at] and matrix.count(3, at) == (ids[:at] == 3).sum()
    places = np.flatnonzero(ids == 500)
    assert [matrix.locate(500, n) for n in range(20)] == places[:20].tolist()
    assert matrix.locate(500, len(places)) == -1 and matrix.count(7) == 0


def test_shards_give_back_every_document(spark, tmp_path):
    texts = {5: "b b", 1: None, 9: "", 7: "long " * 3000, None: "no id", 3: "b b"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, tokens string")
    files = write_shards(docs, WORDS, 2, str(tmp_path))
    found = {r.doc_id: r for r in read_shards(files).collect()}
    whole, at = Tokenizer.from_file(WORDS), 0
    for doc_id, text in sorted((-1 if k is None else k, t or "") for k, t in texts.items()):
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert tuple(found[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert sum(len(open_shard(r.file)[1]) for r in files.collect()) == len(texts)
    assert read_shards(write_shards(docs.limit(0), WORDS, 2, str(tmp_path))).count() == 0


def test_shards_keep_ids_of_more_than_16_digits(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    file = write_shards(docs, WORDS, 70_000, str(tmp_path)).first().file
    assert open_shard(file)[0].tokens()[-1] == 70_000
    with pytest.raises(ValueError):
        write_shards(docs, WORDS, 70_000, str(tmp_path), 16)


def _plain_best_fit(lengths, capacity):
    rooms, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        sequences += at == len(rooms)
        bisect.insort(rooms, (capacity if at == len(rooms) else rooms.pop(at)) - length)
    return sequences


def test_packing_by_counts_is_best_fit_decreasing():
    random.seed(2)
    for _ in range(200):
        capacity = random.choice([7, 10, 64, 100])
        lengths = random.choices(range(1, capacity + 1), k=random.randint(1, 300))
        if random.random() < 0.5:
            lengths = random.choices(lengths[:4], k=len(lengths))
        sequences, placed = collections.defaultdict(list), collections.Counter()
        for length, first, last, each, sequence, offset in best_fit(collections.Counter(lengths), capacity):
            for n in range(last - first):
                sequences[sequence + n // each].append((offset + n % each * length, length))
                placed[length] += 1
        assert placed == collections.Counter(lengths)
        assert len(sequences) == _plain_best_fit(lengths, capacity)
        for parts in sequences.values():
            ends = [a + b for a, b in sorted(parts)]
            assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_documents_are_whole(spark, documents):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 5000), (-4, "word " * 5000)], "doc_id long, text string")
    docs = documents[0].select("doc_id", "text").unionAll(odd)
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in pack(docs, BYTES).collect():
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.tokens) and len(r.tokens) == 4 * r.length
    whole, total = Tokenizer.from_file(BYTES), 0
    for doc_id, text in documents[1] + [(-1, ""), (-2, ""), (-3, "word " * 5000), (-4, "word " * 5000)]:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [2], "<u4")
        parts = [pieces[doc_id][k] for k in range(len(pieces[doc_id]))]
        assert b"".join(p.tokens for p in parts) == ids.tobytes()
        assert len(parts) == -(-len(ids) // 1024) and all(p.length == 1024 for p in parts[1:])
        total += len(ids)
    for parts in sequences.values():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.02 * total / 1024 + 1
    assert pack(docs.limit(0), BYTES).count() == 0


def test_pieces_never_change_the_ids():
    """Any mix of white space, marks and letters, encoded in pieces and whole."""
    random.seed(3)
    parts = ["a", "B", "é", "×", "ñ", " ", "  ", "\n", ".", ",", "'s", "1", "…", "\xa0", " ", "　", "\t", "|", "_", "\x00", "日", "!?", "\x85", "\r\n"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(5000)]
    for path in (WORDS, BYTES):
        plain = Tokenizer.from_file(path)
        ids, starts = encoder(read_tokenizer(path)).encode(pa.array(texts), 2)
        for n, made in enumerate(plain.encode_batch(texts, add_special_tokens=False)):
            assert ids[starts[n] : starts[n + 1]].tolist() == [*made.ids, 2]


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    made = encoder(read_tokenizer(BYTES))
    texts = [pa.array([f"word{n} and other{m} words" for n in range(m, m + 50)]) for m in range(0, 400, 40)]
    expected = [made.encode(t, 2)[0].tolist() for t in texts]
    monkeypatch.setattr(tokens, "REMEMBERED", 60)
    assert [made.encode(t, 2)[0].tolist() for t in texts * 2] == expected * 2
    assert len(made._known.hashes) < 400
