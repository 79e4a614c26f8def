"""Alignment of two tokenizers against a plain comparison of every pair of tokens."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from meteoscope.llm import byte_bpe, queries, token_alignment


def byte_letters():
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@pytest.fixture(scope="module")
def plain():
    """Token ids and bytes of a text by both tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()

    def tokens(text):
        first = [(i, bytes(letters[c] for c in a.id_to_token(i)))
                 for i in a.encode(" " + text, add_special_tokens=False).ids]
        second = []
        for i in b.encode(text):
            p = b.id_to_piece(i)
            second.append((i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else
                           p.replace("▁", " ").encode()))
        whole = b" " + text.encode()
        same = text and all(b"".join(x for _, x in t) == whole for t in (first, second))
        return (first, second) if same else ([], [])

    return tokens


def plain_alignment(texts, tokens):
    def spans(ids):
        at, out = 0, []
        for i, data in ids:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    split = [tuple(spans(t) for t in tokens(text or "")) for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in split]
    counts = collections.Counter(pair for doc in links for pair in doc)
    best = collections.Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for (a, b), doc in zip(split, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if lo < e <= hi) for side in (a, b)]
                  for lo, hi in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()
        out.append((len(a), len(b), len(cuts), len(doc), sum(counts[p] == best[p[1]] for p in doc),
                    sum(counts[p] for p in doc), digest if a else ""))
    return out


TEXTS = ["Hello world, hello there.", "", None, " ", "  two  spaces\n\nlines\t", "l'été naïve — 你好 🙂",
         "<|endoftext|> and <s> </s> <0x0A> <unk>", "a ▁ b", "x" * 500, "same words again " * 60,
         "same words again", "1234567 3.14", "näive ﬁ     end", "tab\x00null"]


def test_alignment_equals_plain_comparison(spark, plain, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART", 40)
    want = plain_alignment(TEXTS, plain)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, a int, pairs int").repartition(3)
    tools = byte_bpe.read_ranks(), token_alignment.read_pieces()
    for frequent in (token_alignment.FREQUENT, 5, 0):
        got = token_alignment.align_tokenizers(docs, *tools, frequent=frequent).collect()
        assert [tuple(r)[1:] for r in sorted(got)] == want
    assert token_alignment.align_tokenizers(docs.limit(0), *tools).collect() == []
    twice = token_alignment.align_tokenizers(docs.unionByName(docs), *tools).collect()
    assert sorted(r["count_sum"] for r in twice) == sorted(2 * w[5] for w in want * 2)


def test_alignment_of_the_landed_documents(spark, data_dir, plain):
    root = f"{data_dir}/sf0.001"
    docs = queries.read_table(spark, root, "documents").select("doc_id", "text").collect()
    got = {r[0]: tuple(r)[1:] for r in queries.aligned_tokens(spark, root).collect()}
    short = [d for d in docs if len(d["text"] or "") < 3000]
    want = plain_alignment([d["text"] for d in short], plain)
    for doc, w in zip(short, want):
        # The corpus-wide figures also depend on the long texts left out here.
        assert got[doc["doc_id"]][:4] == w[:4] and got[doc["doc_id"]][6] == w[6]
