"""Token alignment against a plain version that builds all groups and pairs."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsentry.llm import token_alignment
from cardsentry.llm.tokenizer_text import tokenizer_definition
from tests.llm.frames import documents, odd_rows, prose

FOLDER = os.environ["TOKENIZER_DIR"]
DEFINITION = tokenizer_definition(os.path.join(FOLDER, "byte_bpe_50k.json"))
MODEL = open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb").read()
FIRST = Tokenizer.from_str(DEFINITION)
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
LETTERS = token_alignment.byte_letters()


def groups(text):
    """Groups of (ids, ids) whose tokens cover the same bytes."""
    first, second = FIRST.encode(" " + (text or ""), add_special_tokens=False).ids, SECOND.encode(text or "")
    a = [bytes(LETTERS.index(c) for c in FIRST.id_to_token(i)) for i in first]
    b = [bytes([int(p[3:5], 16)]) if SECOND.is_byte(i) else p.replace("▁", " ").encode() for i in second for p in [SECOND.id_to_piece(i)]]
    if not text or not b"".join(a) == b"".join(b) == (" " + text).encode():
        return []
    found, left, right, i, j = [], [], [], 0, 0
    a_end = b_end = 0
    while i < len(first) or j < len(second):
        if a_end <= b_end and i < len(first):
            left.append(first[i]); a_end += len(a[i]); i += 1
        else:
            right.append(second[j]); b_end += len(b[j]); j += 1
        if a_end == b_end:
            found.append((left, right))
            left, right = [], []
    return found


def plain(rows):
    """What the operator returns, from every link of every document."""
    split = [groups(text) for _, text in rows]
    linked = [[(i, j) for left, right in found for i in left for j in right] for found in split]
    count = Counter(pair for links in linked for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    out = []
    for (doc_id, _), found, links in zip(rows, split, linked):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        out.append((
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            hashlib.sha256(text.encode()).hexdigest() if found else "",
            sum(count[pair] == best[pair[0]] for pair in links), sum(count[pair] for pair in links),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [1, 50, token_alignment.FREQUENT])
def test_alignment_equals_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    mixed = ["naïve café", "日本語テキスト 🎉🎉", "a▁b", "<|endoftext|> <s>", "x  y\t\n", "\x00\x7f", "İstanbul’da"]
    rows = odd_rows() + [(100 + i, text) for i, text in enumerate(mixed)]
    pick = random.Random(3)
    rows += [(300 + i, "".join(pick.choices(["a", "to", " ", "\n", "\t", "\u00a0", "\x1c", "'s", "7"], k=12))) for i in range(300)]
    rows += [(200 + i, prose(i % 7, 80, ("en", "de", "fr")[i % 3])) for i in range(40)]
    table = documents(spark, rows).withColumn("pair", F.lit(1)).withColumn("n", F.lit("clash")).withColumn("row", F.lit(0))
    found = token_alignment.aligned_documents(table, DEFINITION, MODEL)
    assert sorted((tuple(row) for row in found.collect()), key=str) == plain(rows)


def test_no_documents(spark):
    assert token_alignment.aligned_documents(documents(spark, []), DEFINITION, MODEL).count() == 0
