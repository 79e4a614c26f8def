"""The corpus pipeline on made-up prose: shared ids, missing ids, repeated rows, clashing columns."""

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from meteoscope.llm import byte_bpe

CLASHING = ["quality", "n_lines", "n_dropped", "kept", "version", "copy", "copies", "key", "row", "size",
            "token_ids"]
SCHEMA = "doc_id long, text string, source string, n_chars int, " + ", ".join(
    f"{c} string" for c in CLASHING)
COMMON = "This made-up licence line is the same in many documents."


def prose(seed, sentences=12):
    """Made-up prose with the letter statistics of English."""
    words = ("the of and to in a is that for it as was with be by on not he his but at are this have "
             "from or had an they which one you were her all their there been if more when will would "
             "who so no said what up its about into than them can only other new some could time these "
             "two may then do first any my now such like our over man me even most made after also did "
             "many before must through back years where much your way well down should because each "
             "just those people how too little state good very make world still own see men work long "
             "here get both between life being under never day same another know while last might us "
             "great old year off come since against go came right used take three").split()
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(words, 11)).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(12)]
    rows = [(i, t + "\n" + COMMON, f"s{i % 2}") for i, t in enumerate(texts)]
    rows += [(3, prose(50), "s0"), (20, prose(50), "s1"), (20, prose(51), "s1"),
             (None, prose(52), "s0"), (None, prose(52), "s0"), (None, prose(53), None),
             (30, prose(54), "s1"), (30, prose(54), "s1"), (40, "short", "s0"), (41, None, "s0"), (42, "", None)]
    return spark.createDataFrame([(*r, len(r[1] or ""), *CLASHING) for r in rows], SCHEMA)


def test_stages_keep_columns_and_unique_texts(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        assert all(r["quality"] == "quality" and r["row"] == "row" for r in out.collect()), name


def test_one_document_of_each_group_stays(spark, docs):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    texts = [r["text"] for r in left if r["text"]]
    assert sorted(texts) == sorted({r["text"] for r in docs.collect() if r["text"]})


def test_run_reads_a_folder_and_encodes_what_is_left(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch_dir).collect()
    code = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe._tokens(byte_bpe.read_ranks()))
    found = [code.decode(np.frombuffer(r["token_ids"], "<u4").tolist()) for r in out]
    assert {r["n_tokens"] for r in out} == {len(code.encode_ordinary(t)) for t in found}
    assert sum(COMMON in t for t in set(found)) == 1
    assert set(found) <= {r["text"].replace("\n" + COMMON, "") for r in docs.collect() if r["text"]} | {
        prose(0) + "\n" + COMMON}
    assert prose(51) in found or prose(53) in found
    empty = f"{scratch_dir}/empty"
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []
