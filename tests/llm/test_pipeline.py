import base64
import os
import random
import re

import corpus_pipeline
import tiktoken
from tests.llm.rows import documents

from tidemark.llm.bpe import SPLIT_PATTERN, read_ranks
from tidemark.session import checkpoint_root

#: Made up for this test; it opens nothing.
SECRET = "password = q7Zr2Lx9Wm4Tb8Vn3Kc6"


def test_documents_to_tokens(spark, tmp_path):
    chance = random.Random(4)
    words = ["".join(chance.choice("bdfklmnrst") + chance.choice("aeiou") for _ in range(3)) for _ in range(300)]
    texts = [" ".join(chance.choice(words) for _ in range(80)) for _ in range(60)]
    near = texts[0] + " and one more"
    odd = [None, "", "12 34", near, texts[1], texts[1], f"{texts[2][::-1]}\n{SECRET}\n"]
    documents(spark, texts + odd, sources=["s"] * (len(texts) + len(odd))).write.parquet(str(tmp_path / "documents.parquet"))
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    lines = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).splitlines()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    coder = tiktoken.Encoding("known", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: coder.decode(list(r.ids)) for r in rows}
    assert not {60, 61, 62} & set(got)                             # no letters
    assert len({0, 63} & set(got)) == 1 and len({1, 64, 65} & set(got)) == 1
    assert set(range(2, 60)) <= set(got) and all(got[i] == texts[i] for i in range(2, 60))
    assert 66 in got and not re.search("q7Zr2Lx9", got[66]) and texts[2][::-1] in got[66]
    assert len(rows) > len(got)                                    # the mix takes half as many words again
    kept = [x for x in set(os.listdir(root)) - before if x.startswith("corpus-")]
    assert len(kept) == 1 and os.listdir(os.path.join(root, kept[0])) == ["4"]


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
