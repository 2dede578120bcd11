"""Token alignment against whole texts encoded and compared byte by byte. All texts here are made up."""

import hashlib
import os
import random
import subprocess
import sys

import numpy as np
import pytest

from zonecast.llm import queries, tokenizer_alignment

TEXTS = [None, "", " ", "a", "\n", "  two  spaces\n\n and lines \t", "é漢字 😀🜁x naïve", "a▁b", "plain words here", "word ▁ word", "<|endoftext|> and <s> </s> <0x0A>",
         "\x1c\x1d a\x1cb\x85c　d  e", "It's we'll 12345 a1b2 ;\r\n x{\r\n", "▁", "日本語。", "x" * 3000, "نص عربي", "tail \n ", "\x00a \x00"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    mixed = ["".join(pick.choice([*"ab é漢😀\n ▁'.1", " the", " stone", "  "]) for _ in range(pick.randrange(60))) for _ in range(60)]
    texts = [*TEXTS, *mixed, " ".join(pick.choice(["river", "stone", "漢字", "Über"]) for _ in range(4000))]
    return [(i, t, "x", "x") for i, t in enumerate([*texts, *texts[:5]])]


def by_hand(rows, file_a, file_b):
    """The result row of every document, from tokens that whole texts give."""
    import sentencepiece
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(file_a), sentencepiece.SentencePieceProcessor(model_file=file_b)
    a.encode_special_tokens = True
    letters = tokenizer_alignment._byte_letters()
    links, groups, out, holders = {}, {}, {}, {}
    for i, text, *_ in rows:
        wanted = (" " + (text or "")).encode()
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(t)) for t in ids_a]
        pieces = [b.id_to_piece(t) for t in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for p, t in zip(pieces, ids_b, strict=True)]
        if not text or b"".join(bytes_a) != wanted or b"".join(bytes_b) != wanted:
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        of_a, of_b = (np.repeat(np.arange(len(x)), [len(t) for t in x]) for x in (bytes_a, bytes_b))
        links[i] = [(ids_a[x], ids_b[y]) for x, y in sorted(set(zip(of_a.tolist(), of_b.tolist(), strict=True)))]
        for pair in set(links[i]):
            holders[pair] = holders.get(pair, 0) + 1
        ends_a, ends_b = (np.cumsum([len(t) for t in x]).tolist() for x in (bytes_a, bytes_b))
        groups, at = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, ends, strict=True) if at < e <= end) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            at = end
        out[i] = (len(ids_a), len(ids_b), len(groups), len(links[i]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    return {i: (*out[i][:4], sum(holders[p] == best[p[0]] for p in links[i]), sum(holders[p] for p in links[i]), out[i][4]) for i in out}


@pytest.mark.parametrize(("block", "part"), [(16 << 20, 1 << 20), (200, 50)])
def test_alignment_matches_whole_texts(spark, tmp_path, files, rows, monkeypatch, block, part):
    monkeypatch.setattr(tokenizer_alignment, "BLOCK", block)
    monkeypatch.setattr(tokenizer_alignment, "PART", part)
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, id string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got, expected = {r.doc_id: tuple(r)[1:] for r in found.collect()}, by_hand(rows, *files)
    assert set(got) == set(expected)
    assert {i: (rows[i][1], got[i], expected[i]) for i in got if got[i] != expected[i]} == {}


def test_documents_without_tokens(spark, files):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert tokenizer_alignment.align_tokens(empty, *files).count() == 0
    plain = spark.createDataFrame([(None, None), (None, ""), ("b", "▁")], "doc_id string, text string")
    assert sorted(tuple(r)[1:] for r in tokenizer_alignment.align_tokens(plain, *files).collect()) == [(0, 0, 0, 0, 0, 0, "")] * 3


def test_a_task_aligns_in_its_own_thread(files):
    """Threads of the tokenizer would each keep memory of their own, in every worker."""
    if not os.path.isdir("/proc/self/task"):
        pytest.skip("threads are counted under /proc")
    code = """if True:
        import os, sys
        from pathlib import Path
        from zonecast.llm import tokenizer_alignment as t
        a, b = t.ByteLevel(Path(sys.argv[1]).read_text(encoding="utf-8")), t.Pieces(Path(sys.argv[2]).read_bytes())
        before = len(os.listdir("/proc/self/task"))
        t.align([f" stone{i}" for i in range(5000)], a, b, t.Numbers(60_000))
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code, *files], env=env, capture_output=True, text=True, check=True)
    assert int(done.stdout) == 0
