import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.text import TextBlock, shingle_hashes, text_blocks

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\té ", max_size=30)), max_size=8)


@given(TEXTS, st.integers(1, 40))
def test_words_and_hashes_follow_each_text(texts, size):
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    seen, found = {}, []
    for _, block in text_blocks([batch], block_bytes=size):
        starts, ends, first = block.words()
        hashes = block.hash(starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            found.append([bytes(block.data[s:e]).decode() for s, e in zip(starts[a:b], ends[a:b])])
            for word, h in zip(found[-1], hashes[a:b]):
                assert seen.setdefault(word, h) == h
    assert found == [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    assert len(set(seen.values())) == len(seen)


def test_shingles_stay_within_a_text():
    block = TextBlock(pa.array(["a b c", "a b", "", "x a b c"]))
    starts, ends, first = block.words()
    hashes, at = shingle_hashes(block.hash(starts, ends), first, 3)
    assert at.tolist() == [0, 5, 6] and hashes[0] == hashes[2] != hashes[1]
