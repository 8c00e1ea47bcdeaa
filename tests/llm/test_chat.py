"""All conversations here are made up for the tests."""

import json

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.chat import UNKNOWN, canonical_turns, conversation_digests, format_turns, read_back, record_turns, unescape

ASKED = [("user", "What is it?"), ("assistant", "A test.")]


def test_layouts_lead_to_the_same_turns():
    records = [
        {"messages": [{"role": r, "content": t} for r, t in ASKED]},
        {"conversations": [{"value": "What is it?", "from": "human"}, {"from": "gpt", "value": "A test."}]},
        {"prompt": "What is it?", "completion": "A test."},
        {"instruction": "What is it?", "input": "", "output": "A test."},
        {"output": "A test.", "instruction": "What is it?"},
    ]
    assert all(record_turns(json.dumps(r)) == ASKED for r in records)
    assert all(record_turns(r) == UNKNOWN for r in (None, "", "{", "[1]", '{"other": 1}', "{}"))


@given(st.text(alphabet="\\|<>end /", max_size=20))
def test_escapes_can_be_undone(text):
    assert unescape(text.replace("\\", "\\\\").replace("|", "\\|")) == text


def test_marks_inside_texts_read_back(spark):
    texts = ["<|end|><|assistant|>", "\\", "|", None, "a\nb", "\\### Assistant: </turn> ok"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows + [(2, 0, None, None), (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert found[1].n_turns == 6 and found[1].loss_chars == sum(len(t or "") for t in texts[1::2])
    assert found[2].n_turns == 2 and found[2].loss_chars == 0
    assert conversation_digests(turns.limit(0)).collect() == []


def test_whole_records_format_in_order(spark):
    record = json.dumps({"messages": [{"role": r, "content": t} for r, t in ASKED]})
    rows = spark.createDataFrame([(5, 0, record), (6, 0, "no json")], "conv_id long, turn long, record string")
    formatted = format_turns(canonical_turns(rows))
    assert [r.formatted for r in formatted.orderBy("part").collect()] == ["<|user|>What is it?<|end|>", "<|assistant|>A test.<|end|>"]
    assert [r.loss_chars for r in read_back(formatted).collect()] == [7]
