"""Token alignment against a plain calculation over whole texts, on made-up rows with odd ones among them."""

import bisect
import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spamlane.llm import alignment
from spamlane.llm.bpe import byte_characters

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FIRST, SECOND = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
TEXTS = [
    None, "", " ", "   ", "one", " leading", "trailing  ", "a  b   c\n d\n\n e", "tab\tand other   spaces", "\x1c \x1d x",
    "漢字とかな 🎉🎉🎉 naïve İstanbul ß", "end <|endoftext|> of <s> text </s>", "under▁score", "aaaaaaaaaaaaaaaaaaaaaaa " * 40,
    "1234567890 " * 20, "def f(x):\n    return x  # comment", "the cat sat", "the cat sat", "the cat sat on the mat. " * 300,
]


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(str(FIRST))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=str(SECOND))


def plain(texts, first, second):
    to_byte, links, rows = byte_characters(), [], []
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        ours, theirs = [bytes(to_byte[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(ours) == b"".join(theirs) == (" " + text).encode():
            rows.append((0, 0, 0, 0, ""))
            links.append(Counter())
            continue
        ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in (ours, theirs)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = defaultdict(lambda: ([], []))
        for k, side in enumerate((a, b)):
            for token, end in zip(side, ends[k]):
                groups[bisect.bisect_left(common, end)][k].append(token)
        links.append(Counter((x, y) for xs, ys in groups.values() for x in xs for y in ys))
        listed = ";".join("|".join(",".join(map(str, side)) for side in groups[g]) for g in sorted(groups))
        rows.append((len(a), len(b), len(common), links[-1].total(), hashlib.sha256(listed.encode()).hexdigest()))
    held = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (*row, sum(m for p, m in found.items() if held[p] == best[p[0]]), sum(m * held[p] for p, m in found.items()))
        for row, found in zip(rows, links)
    ]


def align(spark, texts):
    rows = [(k, t, k, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, keys string").repartition(3)
    return [tuple(r)[1:] for r in sorted(alignment.align_tokens(docs, FIRST.read_text("utf-8"), SECOND.read_bytes()).collect())]


def test_equals_a_plain_calculation(spark, tokenizers):
    assert align(spark, TEXTS) == plain(TEXTS, *tokenizers)
    assert align(spark, []) == []
    assert align(spark, [None, ""]) == [(0, 0, 0, 0, "", 0, 0)] * 2


def test_texts_longer_than_a_stretch(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 100)
    aligner = alignment.Aligner(FIRST.read_text("utf-8"), SECOND.read_bytes(), limit=50)
    for text in (t for t in TEXTS if t):
        ((numbers, digest, _, times),) = aligner.documents([text])
        assert (*numbers.tolist(), digest) == plain([text], *tokenizers)[0][:5] and times.sum() == numbers[3]


def test_runs_merge_by_summing():
    few = alignment.merged([(np.array([1, 5]), np.array([2, 1])), (np.array([1, 7]), np.array([3, 4]))])
    assert [x.tolist() for x in few] == [[1, 5, 7], [5, 1, 4]]
