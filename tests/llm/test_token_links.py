"""Token alignment against a plain pairwise comparison of byte ranges."""

import json
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featloom.llm.token_links import _byte_of_character, link_tokens, read_vocabularies


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return read_vocabularies()


def _expected(texts, vocabularies):
    byte_level = Tokenizer.from_str(vocabularies.byte_level.decode())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
    byte = _byte_of_character()
    names = {i: t for t, i in json.loads(vocabularies.byte_level)["model"]["vocab"].items()}

    def spans(tokens):
        end = 0
        for i, text in tokens:
            yield i, end, end + len(text)
            end += len(text)

    rows, docs_with = [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in names[i])) for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
             for i in pieces.encode(text or "")]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, cuts = [], sorted({e for *_, e in a} & {e for *_, e in b})
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        docs_with.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (i, _), n in docs_with.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n_groups, len(links), groups, sum(docs_with[p] == best[p[0]] for p in links), sum(docs_with[p] for p in links))
            for n_a, n_b, n_groups, links, groups in rows]


@pytest.mark.parametrize("common_pairs", [1 << 20, 40])
def test_links_match_a_plain_comparison(spark, vocabularies, common_pairs):
    rng = random.Random(7)
    letters = " \n\tab cdetheing.,;()²3é中ñ🙂-'=<|endoftext|>"
    texts = [None, "", " ", "a▁b", "<|endoftext|> plain", "aaaa" * 40, "The tokens line up here. " * 30, "same", "same", "same"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    docs = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            .withColumns({"row": F.lit("x"), "pairs": F.lit(1), "groups": F.lit(2)}))
    found = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"], r["n_best"], r["count_sum"])
             for r in link_tokens(docs, vocabularies, common_pairs=common_pairs).collect()}
    assert found == dict(enumerate(_expected(texts, vocabularies)))


def test_empty_tables_and_digests(spark, vocabularies):
    docs = spark.createDataFrame([(None, "One line."), (3, None)], "doc_id long, text string")
    assert link_tokens(docs.limit(0), vocabularies).count() == 0
    plain, hashed = link_tokens(docs, vocabularies), link_tokens(docs, vocabularies, digest=True)
    expected = plain.select(F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).collect()
    assert sorted(map(tuple, hashed.select("groups").collect())) == sorted(map(tuple, expected))
